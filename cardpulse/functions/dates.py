"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
SLASH_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"

# Slash-separated date formats in default parsing order: month first, then day first.
SLASH_FORMATS = ("M/d/yyyy", "d/M/yyyy")

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd`` or slash-separated date. Return null for invalid or whitespace-padded input."""
    formats = reversed(SLASH_FORMATS) if day_first else SLASH_FORMATS
    slash_date = F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
    return F.when(
        text.rlike(ISO_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    ).when(text.rlike(SLASH_DATE_PATTERN) & ~text.endswith("0000"), slash_date)


def seconds_since_year_one_sql(column: str) -> str:
    """Return a SQL expression for the whole seconds between 0001-01-01 and a TIMESTAMP_NTZ column."""
    return f"bigint({column} - {_MIN_TIMESTAMP_SQL})"


def truncate_to_seconds(column: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to whole seconds. ``date_trunc`` would shift timestamps that fall in a DST gap."""
    return F.expr(
        f"{_MIN_TIMESTAMP_SQL} + INTERVAL 1 SECOND * {seconds_since_year_one_sql(column)}"
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def months_before(base_date: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the target month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 - months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


def monthly_dates(end_date: date, count: int) -> list[date]:
    """Return ``count`` dates at monthly intervals, ending on ``end_date``."""
    return [months_before(end_date, months) for months in reversed(range(count))]
