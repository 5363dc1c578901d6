"""Small building blocks for plans that stay in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nested_literal(value: object, ddl: str) -> Column:
    """A nested literal. It reaches the JVM as one JSON string, which the optimizer folds."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else, so that the result depends on no Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    holder = unique_column_name(rows, "fields")
    rows = rows.withColumn(holder, struct)
    return rows.withColumns(
        {name: F.col(holder)[name] for name in rows.schema[holder].dataType.names}
    ).drop(holder)
