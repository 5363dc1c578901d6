"""Reports on customer engagement with marketing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import engagement, funnel
from cardpulse.operators.purchases import with_score_dates
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.plans.scoring import build_engagement_summary
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.scratch import materialize


def _load_dated_events(
    spark: SparkSession, data_dir: str, as_of: date, rules: Rules
) -> DataFrame:
    return with_score_dates(CleanedFeeds(spark, data_dir, as_of).events(rules), [as_of])


def engagement_events(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Combine clicks and email opens into a single event timeline, weighted for engagement scoring."""
    return engagement.filter_event_history(
        _load_dated_events(spark, data_dir, as_of, rules)
    ).drop("score_date", "seq_no", "days_ago")


def engagement_multiplier(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute recency-weighted engagement and the resulting multiplier per customer and offer category."""
    summary = build_engagement_summary(
        CleanedFeeds(spark, data_dir, as_of), [as_of], rules
    )
    return engagement.compute_multipliers(summary, rules).drop(
        "score_date", "channel_multiplier"
    )


def channel_diversity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the channels each customer engaged on in the last 30 days and compute the resulting multiplier."""
    return engagement.channel_diversity(
        _load_dated_events(spark, data_dir, as_of, rules), rules
    ).drop("score_date")


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, opens, clicks and click rate per offer category and channel, to guide campaign placement."""
    feeds = CleanedFeeds(spark, data_dir)
    return funnel.offer_funnel(
        *map(feeds.table, ("offer_views", "email_opens", "campaign_clicks"))
    )


def view_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each campaign click to an offer impression in the preceding ten minutes."""
    feeds = CleanedFeeds(spark, data_dir)
    return funnel.attribute_clicks(
        materialize(feeds.table("campaign_clicks")), feeds.table("offer_views")
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate distinct engaged customers per offer category, both daily and over the trailing 30 days."""
    return funnel.estimate_campaign_reach(engagement_events(spark, data_dir, as_of))
