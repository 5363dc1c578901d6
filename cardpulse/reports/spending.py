"""Customer spend and spend velocity reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import features, purchases, velocity
from cardpulse.operators.purchases import with_score_dates, summarise_purchases
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules


def rolling_category_spend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each completed transaction with the customer's rolling 90-day spend in its category."""
    purchase_data = CleanedFeeds(spark, data_dir, as_of).categorised_purchases(
        "seq_no", "txn_id"
    )
    return purchases.rolling_category_spend(purchase_data).select(
        "seq_no",
        "txn_id",
        "customer_id",
        "merchant_category",
        "txn_date",
        "amount",
        "rolling_90d_spend",
    )


def spend_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Split all buyers into three equal-sized cohorts by lifetime spend."""
    cohorts_df = Scoring.of_feeds(spark, data_dir, as_of, Part.COHORTS).summary
    return cohorts_df.select("customer_id", "total_spend", "spend_cohort")


def spend_shift_features(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return behaviour change features: new-city utilities, pharmacy spike, spend growth and distinct cities."""
    signals_df = Scoring.of_feeds(spark, data_dir, as_of, Part.SIGNALS).signals
    return signals_df.select(
        "customer_id",
        "new_city_utility_flag",
        "pharmacy_spend_spike",
        "spend_growth_3m",
        "distinct_cities_90d",
    )


def signal_recency(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest purchase date per customer and life event, used as a tie-breaker for close scores."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    event_tags_df = feeds.categories.select("category_id", "life_event_tag")
    return features.compute_signal_recency(
        feeds.latest_purchases_in(event_tags_df, feeds.purchases(), "customer_id")
    )


def monthly_spend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate spend by customer and calendar month over the lookback window (seven months by default)."""
    purchases_df = with_score_dates(
        CleanedFeeds(spark, data_dir, as_of).purchases().union(), [as_of]
    )
    return velocity.monthly_spend(purchases_df, rules).drop("score_date")


def spend_baseline(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each customer's baseline monthly spend and its variability, excluding the current month."""
    summary_df = Scoring.of_feeds(spark, data_dir, as_of, Part.VELOCITY, rules).summary
    return velocity.compute_spend_baseline(summary_df, rules).drop("score_date")


def velocity_calendar(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute spend velocity for dashboards: the current calendar month against all earlier months in the window."""
    summary_df = Scoring.of_feeds(spark, data_dir, as_of, Part.VELOCITY, rules).summary
    return velocity.compute_calendar_velocity(summary_df).drop("score_date")


def velocity_trailing_30d(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute spend velocity for the last 30 days against six prior 30-day periods, avoiding partial months."""
    purchases_df = with_score_dates(
        CleanedFeeds(spark, data_dir, as_of).purchases().union(), [as_of]
    )
    summary_df = summarise_purchases(
        purchases_df.filter(velocity.IN_PERIODS), *velocity.build_period_aggregates()
    )
    return velocity.compute_trailing_velocity(summary_df).drop("score_date")


def approx_spend_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate percentiles of 90-day spend per category, for tuning signal saturation limits."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    return purchases.estimate_spend_percentiles(
        with_score_dates(feeds.categorised_purchases().union(), [as_of]),
        feeds.customers,
    )
