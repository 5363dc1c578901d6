"""Reports on campaign performance and how well the event rules predicted purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import bootstrap, campaigns
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.feeds import read_feed


def ab_assignment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deterministically assign customers with a life event on ``as_of`` to treatment or control."""
    return campaigns.assign_groups(
        Scoring.of_feeds(spark, data_dir, as_of, Part.EVENTS, rules).recommendations,
        rules,
    )


def conversion_attribution(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match each past offer to the customer's purchases for its life event in the following 60 days."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    offers = feeds.table("offer_conversions")
    purchases = feeds.categorised_purchases()
    return campaigns.attribute_raw_purchases(
        offers, purchases, feeds.categories, rules
    ).select(*campaigns.ATTRIBUTION_COLUMNS)


def conversion_stats(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate offers, conversions and estimated incremental spend by campaign date, group and life event."""
    return campaigns.conversion_stats(
        read_feed(spark, data_dir, "offer_conversions"), rules
    )


def event_precision(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the conversion rate of targeted offers with the precision targets, per campaign and life event."""
    return campaigns.event_precision(
        read_feed(spark, data_dir, "offer_conversions"), rules
    )


def ab_uplift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute both groups' conversion rates, the uplift, and realised and projected spend per campaign date."""
    return campaigns.ab_uplift(read_feed(spark, data_dir, "offer_conversions"), rules)


def incremental_spend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute annual spend from targeted conversions per life event, both realised and at full rollout."""
    return campaigns.aggregate_spend_by_event(
        read_feed(spark, data_dir, "offer_conversions"), rules
    )


def executive_kpis(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the executive dashboard KPIs across all campaigns."""
    return campaigns.executive_kpis(
        read_feed(spark, data_dir, "offer_conversions"), rules
    )


def ab_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether treatment and control conversion rates differ significantly for each life event."""
    return campaigns.compute_ab_significance(
        read_feed(spark, data_dir, "offer_conversions")
    )


def ab_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check each campaign for sample ratio mismatch and group overlap, which would invalidate its uplift."""
    return campaigns.ab_balance(read_feed(spark, data_dir, "offer_conversions"), rules)


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time to conversion per life event, which shows how early a campaign can be evaluated."""
    return campaigns.time_to_convert(read_feed(spark, data_dir, "offer_conversions"))


def uplift_bootstrap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each life event's uplift, accounting for repeat offers per customer."""
    return bootstrap.uplift_interval(
        read_feed(spark, data_dir, "offer_conversions"), resamples, seed=seed
    )


def event_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute event rule precision and recall for the latest date whose outcome window closed before ``as_of``."""
    score_date = as_of - timedelta(rules.campaign.window_days + 1)
    feeds = CleanedFeeds(spark, data_dir, as_of)
    scored_df = Scoring(feeds, [score_date], Part.SIGNALS, rules).event_scores
    daily_spend = campaigns.daily_event_spend(
        feeds.categorised_purchases().union(), feeds.categories
    )
    return campaigns.backtest_event_rules(scored_df, daily_spend, score_date, rules)
