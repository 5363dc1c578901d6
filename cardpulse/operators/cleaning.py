"""Clean the raw feeds and report data quality metrics for corrected and rejected rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardpulse.functions.columns import first_match, evaluate_once
from cardpulse.functions.dates import ISO_DATE_PATTERN, parse_date, truncate_to_seconds
from cardpulse.functions.numbers import money_sum, ratio_half_up
from cardpulse.functions.text import parse_flag
from cardpulse.operators import skew
from cardpulse.operators.dedup import (
    drop_sparse_duplicates,
    first_per_key,
    find_duplicates,
)
from cardpulse.sources.scratch import materialize

# Deduplication key: rows that match on these columns are the same purchase, regardless of id or status.
PURCHASE_KEY = ("amount", "customer_id", "merchant_id", "txn_date")
UNCATEGORISED = "UNCATEGORISED"

# The id and timestamp columns of each event log.
LOG_COLUMNS = {
    "offer_views": ("view_id", "viewed_at"),
    "email_opens": ("open_id", "opened_at"),
    "campaign_clicks": ("click_id", "clicked_at"),
    "reward_redemptions": ("redemption_id", "redeemed_at"),
}

_PARSED_PURCHASE_KEY = (*PURCHASE_KEY[:-1], "parsed_date")


def validate_transactions(
    raw: DataFrame, as_of: date, day_first: bool = False
) -> DataFrame:
    """Add ``parsed_date`` and ``reason``, which names the first failed check and is null for valid rows."""
    parsed = raw.withColumn(
        "parsed_date", evaluate_once(parse_date(F.expr("string(txn_date)"), day_first))
    )
    rejection_rules = [
        (F.expr("parsed_date IS NULL"), "unparseable_date"),
        (F.expr(f"parsed_date > DATE '{as_of}'"), "future_date"),
        (F.expr("amount < 0"), "negative_amount"),
    ]
    return parsed.withColumn("reason", first_match(rejection_rules))


def filter_valid_transactions(
    raw: DataFrame, as_of: date, day_first: bool = False
) -> DataFrame:
    """Keep rows with a parseable date up to ``as_of`` and no negative amount, converting ``txn_date`` to a date."""
    return _filter_valid(validate_transactions(raw, as_of, day_first))


def get_future_dated_transactions(
    raw: DataFrame, as_of: date, day_first: bool = False
) -> DataFrame:
    """Return the raw rows dated after ``as_of``, with ``parsed_date`` added and exact duplicates removed."""
    return first_per_key(
        validate_transactions(raw, as_of, day_first).filter("reason = 'future_date'"),
        ["seq_no"],
    )


def _filter_valid(validated: DataFrame) -> DataFrame:
    return (
        validated.filter("reason IS NULL")
        .withColumn("txn_date", F.col("parsed_date"))
        .drop("parsed_date", "reason")
    )


def with_category_key(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_key``, the id of the category whose name exactly matches ``merchant_category``, or null."""
    lookup = categories.groupBy("category_name").agg(
        F.min("category_id").alias("category_key")
    )
    return df.join(lookup, F.expr("merchant_category = category_name"), "left").drop(
        "category_name"
    )


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Map ``category_key``, which is cheaper to shuffle, back to a clean ``merchant_category``."""
    lookup = categories.selectExpr(
        "category_id AS category_key", "category_name AS merchant_category"
    )
    return (
        df.join(lookup, "category_key", "left")
        .drop("category_key")
        .fillna({"merchant_category": UNCATEGORISED})
    )


def recode_unknown_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace categories that are null or have no exact match with ``UNCATEGORISED``. No rows are dropped."""
    return _recode_category(with_category_key(df, categories))


def _recode_category(df: DataFrame) -> DataFrame:
    category = F.expr(f"nvl2(category_key, merchant_category, '{UNCATEGORISED}')")
    return df.withColumn("merchant_category", category).drop("category_key")


def clean_transactions(
    raw: DataFrame, categories: DataFrame, as_of: date, day_first: bool = False
) -> DataFrame:
    """Deduplicate to the first valid row per purchase, parsing dates and recoding unknown categories."""
    purchases = first_per_key(
        filter_valid_transactions(raw, as_of, day_first), PURCHASE_KEY
    )
    return recode_unknown_categories(purchases, categories)


def clean_and_count_transactions(
    raw: DataFrame,
    categories: DataFrame,
    as_of: date,
    day_first: bool,
    observation: Observation,
) -> DataFrame:
    """:func:`clean_transactions` for a stored frame. The pass that looks for duplicates also counts the ``defects``."""
    validated = with_category_key(
        validate_transactions(raw, as_of, day_first), categories
    )
    observed = validated.observe(observation, *_build_defect_counters())
    n_rows = raw.count()
    # Spark loses metrics observed upstream of an empty shuffle, so include invalid rows in duplicate detection.
    if not n_rows:
        return _recode_category(_filter_valid(observed))
    all_keys = observed.withColumn("txn_date", F.col("parsed_date"))
    return drop_sparse_duplicates(
        _recode_category(_filter_valid(validated)), PURCHASE_KEY, n_rows, like=all_keys
    )


def get_rejected_transactions(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the raw rows that cleaning rejects, with the reason and, for duplicates, the retained row's ``seq_no``."""
    columns = ["seq_no", "txn_id", "customer_id", "merchant_id", "amount", "txn_date"]
    # Only a generated id can distinguish exact duplicates. It is nondeterministic, so materialize it.
    validated = validate_transactions(raw.select(*columns), as_of)
    indexed = materialize(
        validated.withColumn("row_id", F.monotonically_increasing_id())
    )
    invalid = indexed.filter("reason IS NOT NULL").selectExpr(
        *columns, "reason", "bigint(NULL) AS kept_seq_no"
    )
    duplicates = find_duplicates(
        indexed.filter("reason IS NULL"), _PARSED_PURCHASE_KEY, "row_id"
    )
    return invalid.unionByName(
        duplicates.selectExpr(*columns, "'duplicate' AS reason", "kept_seq_no")
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the first record per customer and truncate ``created_at`` to a date."""
    return first_per_key(raw, ["customer_id"]).withColumn(
        "created_at", F.expr("date(created_at)")
    )


def clean_merchants(raw: DataFrame) -> DataFrame:
    """Deduplicate to the first record per merchant."""
    return first_per_key(raw, ["merchant_id"])


def standardise_log(df: DataFrame, log_name: str) -> DataFrame:
    """Truncate an event log's timestamps to whole seconds and convert its true/false strings to 1 and 0."""
    _, time_column = LOG_COLUMNS[log_name]
    df = df.withColumn(time_column, truncate_to_seconds(time_column))
    if log_name == "offer_views":
        return df.withColumn("was_clicked", parse_flag(F.expr("string(was_clicked)")))
    return df


def clean_log(raw: DataFrame, log_name: str) -> DataFrame:
    """Deduplicate and standardise one of the four event logs, keeping the first record per event."""
    id_column, _ = LOG_COLUMNS[log_name]
    return standardise_log(first_per_key(raw, [id_column]), log_name)


def clean_stored_log(raw: DataFrame, log_name: str, n_rows: int) -> DataFrame:
    """Clean a materialized DataFrame like :func:`clean_log`.

    For large logs, only candidate duplicates are sorted and shuffled.
    """
    if n_rows <= skew.ROWS_PER_TASK:
        return clean_log(raw, log_name)
    id_column, _ = LOG_COLUMNS[log_name]
    return standardise_log(drop_sparse_duplicates(raw, [id_column], n_rows), log_name)


def union_logs(
    opens: DataFrame, clicks: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Union three clean logs into one table with common id, time and category columns."""

    def align_schema(df: DataFrame, log_name: str, category_column: str) -> DataFrame:
        id_column, time_column = LOG_COLUMNS[log_name]
        renamed = df.withColumnsRenamed(
            {
                id_column: "event_id",
                time_column: "event_time",
                category_column: "category",
            }
        )
        return renamed.withColumn("table_name", F.lit(log_name))

    common_columns = ["table_name", "event_id", "customer_id", "event_time", "category"]
    return (
        align_schema(opens, "email_opens", "offer_category")
        .unionByName(
            align_schema(clicks, "campaign_clicks", "offer_category"),
            allowMissingColumns=True,
        )
        .unionByName(
            align_schema(redemptions, "reward_redemptions", "redemption_category"),
            allowMissingColumns=True,
        )
        .select(
            *common_columns,
            "campaign_id",
            "channel",
            "device_type",
            "points_redeemed",
            "dollar_value",
            "seq_no",
        )
    )


def _build_defect_counters() -> list[Column]:
    """Build row-level defect counters. Except for date formats, each skips rows rejected by an earlier check."""
    is_iso = F.coalesce(F.col("txn_date").rlike(ISO_DATE_PATTERN), F.lit(False))
    return [
        F.count("*").alias("raw_rows"),
        F.expr("count_if(reason IS NULL) AS valid_rows"),
        F.count_if(~is_iso).alias("date_formats_corrected"),
        F.expr("count_if(reason = 'unparseable_date') AS unparseable_dates"),
        F.expr("count_if(reason = 'future_date') AS future_dates"),
        F.expr("count_if(reason = 'negative_amount') AS negative_spends"),
        F.expr(
            "count_if(reason IS NULL AND category_key IS NULL) AS invalid_categories"
        ),
    ]


def count_offer_view_anomalies(raw: DataFrame) -> DataFrame:
    """Return one row counting duplicate views and click flags given as true/false strings."""
    return raw.selectExpr(
        "count_if(lower(was_clicked) IN ('true', 'false')) AS type_mismatches_resolved",
        "count(*) - count(DISTINCT view_id) AS duplicates",
    )


def anomaly_counts(
    transactions: DataFrame, categories: DataFrame, views: DataFrame, as_of: date
) -> DataFrame:
    """Count anomalies in the raw transactions and offer views, with one row per table and anomaly type."""

    def unpivot_counters(counters: DataFrame, table_name: str) -> DataFrame:
        labelled = counters.withColumn("table_name", F.lit(table_name))
        return labelled.unpivot("table_name", counters.columns, "anomaly", "row_count")

    validated = with_category_key(
        validate_transactions(transactions, as_of), categories
    )
    defect_counts = validated.agg(*_build_defect_counters()).drop(
        "raw_rows", "valid_rows"
    )
    key_counts = (
        filter_valid_transactions(transactions, as_of).groupBy(*PURCHASE_KEY).count()
    )
    return (
        unpivot_counters(defect_counts, "transactions")
        .unionByName(
            unpivot_counters(
                key_counts.selectExpr("coalesce(sum(count - 1), 0) AS duplicates"),
                "transactions",
            )
        )
        .unionByName(unpivot_counters(count_offer_view_anomalies(views), "offer_views"))
    )


def cleaning_summary(counts: DataFrame) -> DataFrame:
    """Add the count and percentage of excluded rows, derived from each table's ``raw_rows`` and ``clean_rows``."""
    error_pct = ratio_half_up("100 * excluded_rows", "greatest(raw_rows, 1)", 5, 2)
    return counts.withColumn(
        "excluded_rows", F.expr("raw_rows - clean_rows")
    ).withColumn("error_pct", error_pct)


def date_format_audit(raw: DataFrame) -> DataFrame:
    """Count raw transactions by date format, and how often month-first or day-first is closer to ``created_at``.

    Only ``ambiguous`` dates have two interpretations; the two counts indicate which one the sources use.
    """
    raw_date = F.col("txn_date")
    parsed = raw.withColumn(
        "month_first", evaluate_once(parse_date(raw_date))
    ).withColumn("day_first", evaluate_once(parse_date(raw_date, True)))
    format_rules = [
        (F.isnull("month_first"), "unparseable"),
        (raw_date.rlike(ISO_DATE_PATTERN), "iso"),
        (F.expr("month_first != day_first"), "ambiguous"),
    ]
    distance_diff = (
        "abs(datediff(created_at, day_first)) - abs(datediff(created_at, month_first))"
    )
    return parsed.groupBy(
        first_match(format_rules, "unambiguous").alias("date_format")
    ).agg(
        F.count("*").alias("row_count"),
        F.expr(f"count_if({distance_diff} > 0) AS nearer_month_first"),
        F.expr(f"count_if({distance_diff} < 0) AS nearer_day_first"),
    )


def uncategorised_spend(
    raw: DataFrame, categories: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate purchases per unknown category value, with the known category it matches if trimmed and uppercased."""
    purchases = first_per_key(filter_valid_transactions(raw, as_of), PURCHASE_KEY)
    unmatched = with_category_key(purchases, categories).filter("category_key IS NULL")
    totals = unmatched.groupBy("merchant_category").agg(
        F.count("*").alias("txn_count"), money_sum().alias("spend")
    )
    category_names = categories.selectExpr(
        "category_name AS likely_category"
    ).distinct()
    return totals.join(
        category_names,
        F.expr("upper(trim(merchant_category)) = likely_category"),
        "left",
    )
