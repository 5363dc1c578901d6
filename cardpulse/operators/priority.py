"""Combine life-event, RFM and velocity results into a priority index and action tier."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import first_match, evaluate_once, translate
from cardpulse.functions.numbers import round_half_even
from cardpulse.operators.consent import get_consenting_customers
from cardpulse.operators.life_events import MAX_SCORE
from cardpulse.operators.purchases import GRAIN, with_score_dates
from cardpulse.rules import Rules

MIN_RFM_SUM = 3
POINTS_PER_RFM_STEP = 3


def join_engine_results(
    customers: DataFrame, dates: Sequence[date], *results: DataFrame
) -> DataFrame:
    """Left-join engine results to one row per consenting customer and date. Missing results are null."""
    customer_dates = with_score_dates(get_consenting_customers(customers), dates)
    return reduce(
        lambda acc, result: acc.join(result, GRAIN, "left"), results, customer_dates
    )


def build_score_profile(engine_results: DataFrame, rules: Rules) -> DataFrame:
    """Select the customer's profile and the main results of each engine."""
    return engine_results.selectExpr(
        *GRAIN,
        "age",
        "city",
        "income_band",
        "card_type",
        "r_score",
        "f_score",
        "m_score",
        "rfm_combined",
        "segment AS rfm_segment",
        *rules.score_columns,
        "top_event",
        "opportunity_score AS life_event_score",
        "recommended_product",
        "conflict_flag",
        "velocity_score",
        "velocity_label",
        "velocity_weight",
        "engagement_multiplier",
        "channel_multiplier",
    )


def action_tier(index_col: str, rules: Rules) -> Column:
    """Return the most urgent tier whose lower bound the index meets."""
    *upper_tiers, (lowest_tier, _) = rules.priority.tiers
    return first_match(
        [(F.expr(f"{index_col} >= {bound}"), tier) for tier, bound in upper_tiers],
        lowest_tier,
    )


def with_priority(engine_results: DataFrame, rules: Rules) -> DataFrame:
    """Add ``rfm_weight``, ``priority_index`` and ``action_tier`` to the engine results.

    The life-event score is weighted by the customer's RFM segment and velocity. Without an event the index
    falls back to the RFM sum, so that high-value customers still rank above dormant ones.
    """

    def value_or_default(column: str, default: int = 1) -> str:
        return f"coalesce(nullif({column}, 0), {default})"

    factors = ["opportunity_score", "rfm_weight", value_or_default("velocity_weight")]
    if rules.priority.repeat_multipliers:
        factors += [
            value_or_default("engagement_multiplier"),
            value_or_default("channel_multiplier"),
        ]
    fallback = f"{value_or_default('rfm_combined', MIN_RFM_SUM)} * {POINTS_PER_RFM_STEP} * {value_or_default('velocity_weight')}"
    index_expr = f"least(if(opportunity_score != 0, {' * '.join(factors)}, {fallback}), {MAX_SCORE}D)"
    return (
        engine_results.withColumn(
            "rfm_weight",
            translate("segment", dict(rules.priority.segment_weights), 1.0),
        )
        .withColumn("priority_index", evaluate_once(F.expr(index_expr)))
        .withColumn("priority_index", round_half_even("priority_index", 2))
        .withColumn("action_tier", action_tier("priority_index", rules))
    )


def customer_priority(engine_results: DataFrame, rules: Rules) -> DataFrame:
    """Build the customer priority table."""
    return with_priority(engine_results, rules).selectExpr(
        *GRAIN,
        "opportunity_score AS life_event_score",
        "segment AS rfm_segment",
        "rfm_weight",
        "velocity_weight",
        "engagement_multiplier",
        "channel_multiplier",
        "priority_index",
        "top_event",
        "recommended_product",
        "action_tier",
    )


def find_tier_changes(
    priority: DataFrame, old_date: date, new_date: date, rules: Rules
) -> DataFrame:
    """Return the customers whose tier or top event differs between two dates in the priority history."""
    tracked_columns = {
        "tier": "action_tier",
        "event": "top_event",
        "index": "priority_index",
    }
    pivoted = priority.groupBy("customer_id").agg(
        *[
            F.expr(
                f"max({column}) FILTER (WHERE score_date = DATE '{day}') AS {prefix}_{name}"
            )
            for name, column in tracked_columns.items()
            for prefix, day in (("old", old_date), ("new", new_date))
        ]
    )
    tier_bounds = dict(rules.priority.tiers)
    delta = translate("new_tier", tier_bounds) - translate("old_tier", tier_bounds)
    changed = pivoted.filter(
        "old_tier IS DISTINCT FROM new_tier OR old_event IS DISTINCT FROM new_event"
    )
    return changed.withColumn(
        "direction",
        first_match([(delta > 0, "up"), (delta < 0, "down"), (delta == 0, "same")]),
    )
