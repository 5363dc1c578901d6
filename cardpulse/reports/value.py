"""Customer value reports based on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.dates import monthly_dates
from cardpulse.operators import rfm
from cardpulse.operators.ranking import equal_ends
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.plans.scoring import Part, Scoring, build_customer_summary
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules


def rfm_raw(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return days since the last purchase, purchase count and lifetime spend per customer."""
    summary_df = build_customer_summary(
        CleanedFeeds(spark, data_dir, as_of), [as_of], Part.RFM, DEFAULT_RULES
    )
    return rfm.buyers(summary_df).drop("score_date")


def rfm_equal_groups(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute RFM scores for dashboards by splitting each metric into five equal-sized buckets."""
    buyers_df = Scoring.of_feeds(spark, data_dir, as_of, Part.RFM).buyers
    return rfm.customer_rfm(
        buyers_df, rfm.compute_quintile_cuts(buyers_df, equal_ends)
    ).drop("score_date", "segment")


def rfm_segment_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise the size, share and average value of each RFM segment."""
    return rfm.summarise_segments(
        Scoring.of_feeds(spark, data_dir, as_of, Part.RFM, rules).rfm
    ).drop("score_date")


def rfm_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the RFM job's quintiles with the dashboards' equal-sized buckets."""
    scoring = Scoring.of_feeds(spark, data_dir, as_of, Part.RFM)
    return rfm.reconcile_scores(
        scoring.buyers,
        scoring.rfm_cuts(),
        rfm.compute_quintile_cuts(scoring.buyers, equal_ends),
    )


def segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, months: int = 5
) -> DataFrame:
    """Return month-over-month customer transitions between RFM segments."""
    score_dates = monthly_dates(as_of, months + 1)
    transitions_df = rfm.segment_migration(
        Scoring.of_feeds(spark, data_dir, score_dates, Part.RFM).rfm
    )
    return transitions_df.filter(F.col("score_date") > score_dates[0])


def redemptions_by_segment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise reward redemptions and their cost by RFM segment and redemption category."""
    scoring = Scoring.of_feeds(spark, data_dir, as_of, Part.RFM, rules)
    feeds = scoring.inputs
    return rfm.redemptions_by_segment(
        feeds.table("reward_redemptions"), feeds.customers, scoring.rfm
    )
