import sys

from cardpulse.cli import main

sys.exit(main())
