"""Reports on each customer's predicted life event and the supporting evidence."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import dashboards, life_events
from cardpulse.operators.consent import filter_by_consent
from cardpulse.operators.purchases import with_score_dates
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules


def life_event_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each consenting buyer's unrounded score (0 to 100) for every life event."""
    scored_df = Scoring.of_feeds(
        spark, data_dir, as_of, Part.SIGNALS, rules
    ).event_scores
    return scored_df.select("customer_id", *rules.score_columns)


def qualified_events(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every life event for which a customer's score meets the threshold, before arbitration."""
    scored_df = Scoring.of_feeds(
        spark, data_dir, as_of, Part.SIGNALS, rules
    ).event_scores
    return life_events.qualified_events(scored_df, rules).drop("score_date")


def event_arbitration(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's top life event and the arbitration rule that selected it."""
    recommendations = Scoring.of_feeds(
        spark, data_dir, as_of, Part.EVENTS, rules
    ).recommendations
    return recommendations.select(
        "customer_id",
        "qualified_count",
        "conflict_flag",
        "top_event",
        "top_score",
        "decided_by",
    )


def event_recommendation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the recommended product for each customer's top event, with the arbitration reason."""
    recommendations = Scoring.of_feeds(
        spark, data_dir, as_of, Part.EVENTS, rules
    ).recommendations
    return recommendations.select(
        "customer_id",
        "top_event",
        "recommended_product",
        "conflict_flag",
        "arbitration_reason",
    )


def signal_evidence_trail(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build an audit trail of the points each signal contributed, per customer and life event."""
    signals = Scoring.of_feeds(spark, data_dir, as_of, Part.SIGNALS, rules).signals
    return life_events.build_evidence_trail(signals, rules).drop("score_date")


def configured_event_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute life event scores from the category table's weights, which analysts can edit without code changes."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    scores = life_events.compute_configured_scores(
        with_score_dates(feeds.categorised_purchases().union(), [as_of]),
        feeds.categories,
    )
    return filter_by_consent(scores, feeds.customers).drop("score_date")


def customer_evidence(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    customer_ids: Collection[int] | None = None,
    cohorts: Collection[str] | None = None,
) -> DataFrame:
    """Return event scores, top event and reason for analysts, optionally filtered by customer or spend cohort."""
    recommendations = Scoring.of_feeds(
        spark, data_dir, as_of, Part.EVENTS | Part.COHORTS, rules
    ).recommendations
    return dashboards.customer_evidence(recommendations, rules, customer_ids, cohorts)


def product_distribution(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count customers per recommended product."""
    return dashboards.product_distribution(
        Scoring.of_feeds(spark, data_dir, as_of, Part.EVENTS, rules).recommendations
    )
