"""Late-arriving and corrected transactions: parse the lines of delivered files into ledger changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardpulse.functions.columns import first_match, evaluate_once
from cardpulse.functions.dates import truncate_to_month
from cardpulse.operators.cleaning import (
    recode_unknown_categories,
    filter_valid_transactions,
)
from cardpulse.operators.dedup import first_per_key, last_per_key
from cardpulse.operators.membership import KeySet
from cardpulse.sources.schemas import RAW_FEEDS

# Each line contains the transaction feed's columns up to and including status.
LINE_FIELDS = StructType(RAW_FEEDS["transactions"].fields[:9])

# Matches one field and its trailing comma: either fully quoted with inner quotes doubled, or without any quotes.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_ID_PATTERN = r"^\d+\z"
_NUMBER_PATTERNS = {
    "txn_id": _ID_PATTERN,
    "customer_id": _ID_PATTERN,
    "merchant_id": _ID_PATTERN,
    "amount": r"^-?\d{1,10}(\.\d{1,2})?\z",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into nine typed fields, or assign it a ``reject_reason``.

    A CSV reader would repair stray quotes and round or trim numbers, hiding corruption in a financial
    feed. Here a line is well formed only if rejoining its fields reproduces the original text.
    """
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    split_df = lines.filter("line_no != 1 AND line_text != ''").withColumn(
        "fields", evaluate_once(raw_fields)
    )
    string_columns = {
        name: F.expr(_unquote(f"get(fields, {index})"))
        for index, name in enumerate(LINE_FIELDS.names)
    }
    unquoted_df = split_df.withColumns(string_columns)

    typed_columns = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in LINE_FIELDS
    }
    reject_rules = [
        (
            F.expr(
                f"size(fields) != {len(LINE_FIELDS)} OR array_join(fields, ',') != line_text"
            ),
            "malformed",
        ),
        *[
            (
                F.isnotnull(name)
                & (~F.col(name).rlike(pattern) | F.isnull(typed_columns[name])),
                "bad_number",
            )
            for name, pattern in _NUMBER_PATTERNS.items()
        ],
        (F.isnull("txn_id"), "missing_id"),
    ]
    is_accepted = F.isnull("reject_reason")
    return unquoted_df.withColumn(
        "reject_reason", evaluate_once(first_match(reject_rules))
    ).select(
        *lines.columns,
        *[
            F.when(is_accepted, value).alias(name)
            for name, value in typed_columns.items()
        ],
        "reject_reason",
    )


def _unquote(field: str) -> str:
    unescaped_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unescaped_sql}, {field}), '')"""


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reject_reason IS NULL").drop("line_text", "reject_reason")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reject_reason IS NOT NULL").drop(*LINE_FIELDS.names)


def with_month(transactions: DataFrame) -> DataFrame:
    """Add ``txn_month``, the partition column for transactions."""
    return transactions.withColumn("txn_month", truncate_to_month("txn_date"))


def build_initial_ledger(transactions: DataFrame) -> DataFrame:
    """Build the ledger before any corrections, keeping the earliest cleaned row per transaction id."""
    deduplicated_df = with_month(first_per_key(transactions, ["txn_id"]))
    return deduplicated_df.selectExpr(
        *LINE_FIELDS.names, "txn_month", "bigint(NULL) AS line_id"
    )


def filter_valid_changes(
    parsed_df: DataFrame, categories: DataFrame, as_of: date
) -> DataFrame:
    """Return the well-formed lines that pass cleaning, with dates parsed and unknown categories recoded."""
    return recode_unknown_categories(
        filter_valid_transactions(parsed_df.filter("reject_reason IS NULL"), as_of),
        categories,
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the last delivered version of each transaction id, in the ledger schema."""
    latest_df = last_per_key(changes, ["txn_id"], order=["line_id"])
    return with_month(latest_df).select(*LINE_FIELDS.names, "txn_month", "line_id")


def find_unapplied_changes(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the changes newer than the ledger's version, each with the ``stored_month`` of the row it replaces.

    The ledger is filtered to the batch's keys during the scan, which avoids shuffling it.
    ``changes`` is read multiple times, so pass a materialized DataFrame.
    """
    matched_df = KeySet(changes.select("txn_id")).matching(ledger)
    existing_df = matched_df.selectExpr(
        "txn_id", "line_id AS stored_line_id", "txn_month AS stored_month"
    )
    unapplied_df = changes.join(existing_df, "txn_id", "left").filter(
        "stored_line_id IS NULL OR line_id > stored_line_id"
    )
    return unapplied_df.drop("stored_line_id")
