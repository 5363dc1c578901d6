"""Parsing and normalization of free-text columns."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as true in the feeds' boolean columns.
TRUE_STRINGS = ("true", "1", "1.0")

# Code point ranges of the Latin, Greek and Cyrillic blocks that contain accented letters.
_ACCENTED_RANGES = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))


def parse_flag(text: Column) -> Column:
    """Return 1 for a case-insensitive match in ``TRUE_STRINGS``, else 0 (including null and padded values)."""
    return F.when(F.lower(text).isin(*TRUE_STRINGS), 1).otherwise(0)


def normalize_city(city: Column) -> Column:
    """Lowercase a city name and strip accents and trailing spaces for comparison."""
    trimmed = F.rtrim(city)
    unaccented = F.regexp_replace(
        F.translate(trimmed, *_build_accent_table()), r"\p{M}", ""
    )
    return F.lower(
        F.when(F.octet_length(trimmed) == F.length(trimmed), trimmed).otherwise(
            unaccented
        )
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the accented and base letter strings for ``F.translate`` from Unicode NFD forms and names."""
    letters = [
        chr(code_point)
        for block in _ACCENTED_RANGES
        for code_point in block
        if chr(code_point).isalpha()
    ]
    base_letters = {
        letter: _strip_stroke(unicodedata.normalize("NFD", letter)[0])
        for letter in letters
    }
    replacements = {
        letter: base for letter, base in base_letters.items() if base != letter
    }
    return "".join(replacements), "".join(replacements.values())


def _strip_stroke(letter: str) -> str:
    """Map a Latin letter with a stroke to its base letter by Unicode name, since it has no decomposition."""
    name_match = re.fullmatch(
        r"(LATIN \w+ LETTER \w) WITH STROKE", unicodedata.name(letter, "")
    )
    return unicodedata.lookup(name_match[1]) if name_match else letter
