"""Helpers for building column expressions from configuration."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        otherwise
    )


def translate(column: str, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Map a column's values to the literals or columns in ``mapping``, falling back to ``default``."""
    decode_args = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.call_function("decode", F.col(column), *decode_args, F.lit(default))


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. Order matters for floating-point addition."""
    return reduce(operator.add, terms)


def make_struct(**fields: Any) -> Column:
    """Build a struct from named literals and columns."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into every pushed filter. Wrapping it in a generator
    prevents this, because filters on a generator's output cannot be pushed below it.
    """
    return F.explode(F.array(expr))
