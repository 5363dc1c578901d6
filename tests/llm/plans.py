"""Looking at physical plans."""

import re

from pyspark.sql import DataFrame


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_no_python_operators(frame: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(frame))
