"""Cleaned feeds and data quality reports on the raw feeds."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import cleaning, consent
from cardpulse.operators.constraints import CONSTRAINTS, count_violations
from cardpulse.operators.purchases import with_eligibility_flags
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.rules import DEFAULT_AS_OF
from cardpulse.sources.schemas import RAW_FEEDS


def clean_transactions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Parse transaction dates, normalise categories and drop future-dated, negative and duplicate rows."""
    return CleanedFeeds(spark, data_dir, as_of).table("transactions")


def clean_offer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per offer impression, with a 0/1 click flag and second-precision timestamps."""
    return CleanedFeeds(spark, data_dir).table("offer_views")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per customer, with the creation timestamp truncated to a date."""
    return CleanedFeeds(spark, data_dir).customers


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per merchant."""
    return CleanedFeeds(spark, data_dir).table("merchants")


def clean_engagement_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the email open, click and redemption logs, keeping the first record per event."""
    feeds = CleanedFeeds(spark, data_dir)
    return cleaning.union_logs(
        *map(feeds.table, ("email_opens", "campaign_clicks", "reward_redemptions"))
    )


def anomaly_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each type of data quality issue in raw transactions and offer views."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    return cleaning.anomaly_counts(
        feeds.raw("transactions"), feeds.categories, feeds.raw("offer_views"), as_of
    )


def cleaning_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count raw, clean and excluded rows per feed, as a read-only dry run of the cleaning job."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    counts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
        )
        for name in RAW_FEEDS
        for stage, df in (
            ("raw_rows", feeds.raw(name)),
            ("clean_rows", feeds.table(name)),
        )
    ]
    counts_by_feed = (
        reduce(DataFrame.union, counts)
        .groupBy("table_name")
        .pivot("stage", ["raw_rows", "clean_rows"])
    )
    return cleaning.cleaning_summary(counts_by_feed.sum("row_count"))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction date formats and infer whether ambiguous dates are month-first or day-first."""
    return cleaning.date_format_audit(CleanedFeeds(spark, data_dir).raw("transactions"))


def uncategorised_spend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate spend with an unknown category, which no signal counts, by its raw point-of-sale category text."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    return cleaning.uncategorised_spend(
        feeds.raw("transactions"), feeds.categories, as_of
    )


def constraint_violations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the cleaned rows that violate each warehouse constraint, as a dry run of the load."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    return reduce(
        DataFrame.union,
        [count_violations(name, feeds, parents=feeds) for name in CONSTRAINTS],
    )


def opt_out_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who opted out of behavioural scoring at sign-up."""
    return consent.opt_out_registry(CleanedFeeds(spark, data_dir).customers)


def eligible_transactions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the completed transactions used for scoring, with positive-amount and consent flags."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    purchases = feeds.categorised_purchases("seq_no", "txn_id", "txn_city")
    columns = [
        "seq_no",
        "txn_id",
        "customer_id",
        "merchant_id",
        "merchant_category",
        "amount",
        "txn_date",
        "txn_city",
    ]
    return with_eligibility_flags(purchases, feeds.customers).select(
        *columns, "is_positive", "is_consenting"
    )
