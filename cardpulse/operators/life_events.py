"""Rule-based life-event scores from 0 to 100, and their supporting evidence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import make_struct
from cardpulse.functions.numbers import money_sum
from cardpulse.operators.purchases import GRAIN, history
from cardpulse.rules import Rules, Signal

MAX_SCORE = 100


def strength(signal: Signal) -> str:
    """Return the SQL expression for a signal's strength, from 0 to 1. A null feature value is treated as 0."""
    value = f"coalesce(double({signal.feature}), 0D)"
    limit = f"{float(signal.limit)}D"
    return {
        "saturating": f"least({value} / {limit}, 1D)",
        "stepped": f"CASE WHEN {value} >= {limit} THEN 1D WHEN {value} >= {limit} - 1 THEN 0.5D ELSE 0D END",
        "above": f"if({value} > {limit}, 1D, 0D)",
    }[signal.kind]


def _signal_points_sql(signal: Signal) -> str:
    return f"{float(signal.weight)}D * {strength(signal)}"


def with_event_scores(signals: DataFrame, rules: Rules) -> DataFrame:
    """Add each event's unrounded score: its signal points, summed in order and capped at ``MAX_SCORE``."""
    scores = {
        event.score_column: F.expr(
            f"least({' + '.join(map(_signal_points_sql, event.signals))}, {MAX_SCORE}D)"
        )
        for event in rules.events
    }
    return signals.withColumns(scores)


def qualified_events(scored_df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per customer and event whose score meets its threshold."""
    event_structs = [
        make_struct(
            life_event=event.name,
            score=F.col(event.score_column),
            threshold=event.threshold,
        )
        for event in rules.events
    ]
    return scored_df.select(*GRAIN, F.inline(F.array(*event_structs))).filter(
        "score >= threshold"
    )


def build_evidence_trail(signals: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per signal that contributed points to a customer's score, so that scores can be audited."""
    signal_structs = [
        F.struct(
            F.lit(event.name).alias("life_event"),
            F.expr(f"'{signal.feature}' AS signal"),
            F.expr(f"double({signal.feature}) AS feature_value"),
            F.expr(f"{_signal_points_sql(signal)} AS points"),
            F.expr(f"int(ceil({signal.weight})) AS max_points"),
        )
        for event in rules.events
        for signal in event.signals
    ]
    return signals.select(*GRAIN, F.inline(F.array(*signal_structs))).filter(
        "points > 0"
    )


def compute_configured_scores(
    purchases: DataFrame, categories: DataFrame, days: int = 90
) -> DataFrame:
    """Score events using only the category table's tags and weights, so analysts can configure the signals.

    A ``spend_scaled`` category contributes its weight in proportion to spend, up to its threshold. ``binary`` gives
    the full weight for any purchase. ``frequency`` gives half the weight for one purchase and all of it for more.
    """
    config_columns = [
        "life_event_tag",
        "category_id",
        "signal_weight",
        "signal_type",
        "spend_threshold",
    ]
    tagged_df = categories.filter("life_event_tag != 'neutral'")
    signal_config_df = tagged_df.selectExpr(
        "category_name AS merchant_category", *config_columns
    )
    per_category_df = (
        history(purchases)
        .filter(f"days_ago <= {days}")
        .join(signal_config_df, "merchant_category")
        .groupBy(*GRAIN, *config_columns)
        .agg(money_sum().alias("spend"), F.count("*").alias("purchases"))
    )
    points_sql = """signal_weight * CASE
        WHEN signal_type = 'spend_scaled' AND spend_threshold > 0
            THEN least(double(spend) / double(spend_threshold), 1D)
        WHEN signal_type = 'binary' THEN 1D
        WHEN signal_type = 'frequency' THEN if(purchases > 1, 1D, 0.5D)
        ELSE 0D END"""
    return per_category_df.groupBy(*GRAIN, "life_event_tag").agg(
        F.count("*").alias("category_count"),
        F.expr(f"least(sum({points_sql}), {MAX_SCORE}D) AS score"),
    )
