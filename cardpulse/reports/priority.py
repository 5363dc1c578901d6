"""Priority index reports: top customers, tier changes and rule comparisons."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import dashboards, priority, rfm
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules

# Priority rule overrides to compare against the active rules.
RULE_VARIANTS = {
    "single_multiplier": {"repeat_multipliers": False},
    "consent_first": {"consent_first": True},
}


def customer_score_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one wide row per consenting customer with their profile and the output of all three scoring engines."""
    engines_df = Scoring.of_feeds(spark, data_dir, as_of, Part.PRIORITY, rules).engines
    return priority.build_score_profile(engines_df, rules).drop("score_date")


def segment_event_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot mean priority into a heat map with RFM segments as rows and life events as columns."""
    scoring = Scoring.of_feeds(spark, data_dir, as_of, Part.PRIORITY, rules)
    return dashboards.segment_event_matrix(scoring.priority, rules)


def segment_event_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate customer count, mean priority and mean opportunity score by RFM segment and life event."""
    return dashboards.segment_event_summary(
        Scoring.of_feeds(spark, data_dir, as_of, Part.PRIORITY, rules).priority
    )


def top_priority_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    count: int = 50,
) -> DataFrame:
    """Return the top high-value customers who are approaching a life event, ranked by priority."""
    engines_df = Scoring.of_feeds(spark, data_dir, as_of, Part.PRIORITY, rules).engines
    return dashboards.top_priority_customers(engines_df, rules, count)


def label_distributions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count customers per RFM segment, velocity label and action tier, for run monitoring."""
    scoring = Scoring.of_feeds(spark, data_dir, as_of, Part.PRIORITY, rules)
    return dashboards.label_distributions(
        {
            "segment": scoring.rfm,
            "velocity_label": scoring.velocity,
            "action_tier": scoring.priority,
        }
    )


def priority_tier_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    days: int = 7,
) -> DataFrame:
    """Find customers whose action tier or life event differs from ``days`` ago, so campaigns act only on changes."""
    previous_date = as_of - timedelta(days)
    scoring = Scoring.of_feeds(
        spark, data_dir, [previous_date, as_of], Part.PRIORITY, rules
    )
    return priority.find_tier_changes(scoring.priority, previous_date, as_of, rules)


def priority_rule_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare action tiers when multipliers are applied once, or RFM quintiles use only consenting customers."""
    scoring = Scoring.of_feeds(spark, data_dir, as_of, Part.PRIORITY, rules)
    tiers_df = priority.with_priority(scoring.engines, rules).withColumnRenamed(
        "action_tier", "default_tier"
    )
    for name, overrides in RULE_VARIANTS.items():
        variant_rules = replace(rules, priority=replace(rules.priority, **overrides))
        rescored_df = rfm.with_rfm(
            tiers_df, scoring.rfm_cuts(variant_rules.priority.consent_first)
        )
        tiers_df = priority.with_priority(rescored_df, variant_rules).withColumnRenamed(
            "action_tier", name
        )
    comparison_df = tiers_df.unpivot(
        "default_tier", list(RULE_VARIANTS), "variant", "variant_tier"
    )
    return dashboards.count_by(comparison_df, "variant", "default_tier", "variant_tier")
