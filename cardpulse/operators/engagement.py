"""Customer engagement per offer category, and the multipliers it applies to life-event scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import translate
from cardpulse.functions.numbers import round_half_even
from cardpulse.operators.life_events import MAX_SCORE
from cardpulse.operators.moving_average import ExponentialMovingAverage
from cardpulse.operators.purchases import GRAIN
from cardpulse.operators.skew import find_large_keys, repartition_by_row_count
from cardpulse.rules import Rules

IS_USABLE = "customer_id IS NOT NULL AND event_time IS NOT NULL"

# Approximate event count above which a customer is aggregated in chunks instead of collected into one row.
LONG_HISTORY = 10_000


def build_event_timeline(
    clicks: DataFrame, opens: DataFrame, rules: Rules
) -> DataFrame:
    """Union clicks and email opens into a common schema, with each event's value for engagement scoring."""

    def normalize_events(
        df: DataFrame, event_type: str, channel_sql: str, time_column: str, value: int
    ) -> DataFrame:
        return df.selectExpr(
            f"'{event_type}' AS event_type",
            f"{event_type}_id AS event_id",
            "customer_id",
            "offer_category",
            f"{channel_sql} AS channel",
            f"{time_column} AS event_time",
            f"{value} AS event_value",
            "seq_no",
        )

    click_events_df = normalize_events(
        clicks, "click", "lower(channel)", "clicked_at", rules.engagement.click_value
    )
    return click_events_df.unionByName(
        normalize_events(
            opens, "open", "'email'", "opened_at", rules.engagement.open_value
        )
    )


def filter_event_history(events: DataFrame) -> DataFrame:
    """Keep events that have a customer id and occurred on or before their ``score_date``, and add ``days_ago``."""
    usable_df = events.filter(IS_USABLE).selectExpr(
        "*", "datediff(score_date, date(event_time)) AS days_ago"
    )
    return usable_df.filter("days_ago >= 0")


def summarise_engagement(
    events: DataFrame, rules: Rules, like: DataFrame | None = None, n_rows: int = 0
) -> DataFrame:
    """Compute ``distinct_channels_30d`` and per-category ``event_counts`` and ``ewmas`` for each engaged customer.

    The EWMA starts at 0 and is updated with each event's value in time order, so it decays per event,
    not per day. Multipliers can fall on rounding boundaries, so events must be applied in exactly that order.

    Most customers need one shuffle and one sorted fold. Hot keys (pooled accounts) are spread across tasks and
    aggregated in chunks, with the same result. They are detected by sampling ``events``, or ``like`` if a cheaper
    source is given. Pass the approximate event count as ``n_rows`` to bound the number of events per task.
    """
    settings = rules.engagement
    n_categories = len(rules.offer_categories)
    ewma = ExponentialMovingAverage(
        settings.smoothing, (settings.open_value, settings.click_value)
    )
    encoded_df = filter_event_history(events).select(
        *GRAIN,
        translate(
            "offer_category",
            {name: code for code, name in enumerate(rules.offer_categories)},
        ).alias("code"),
        F.col("event_time").alias("time"),
        F.expr("double(event_value) AS value"),
        F.expr(f"if(days_ago <= {settings.channel_days}, channel, NULL) AS channel"),
    )
    is_hot_key = find_large_keys(
        events if like is None else like, "customer_id", LONG_HISTORY
    )
    if is_hot_key is None:
        return _aggregate_full_history(encoded_df, ewma, n_categories, n_rows)
    hot_key_summary_df = _aggregate_in_chunks(
        encoded_df.filter(is_hot_key), ewma, n_categories
    )
    return _aggregate_full_history(
        encoded_df.filter(~is_hot_key), ewma, n_categories, n_rows
    ).unionByName(hot_key_summary_df)


def _aggregate_full_history(
    encoded_df: DataFrame,
    ewma: ExponentialMovingAverage,
    n_categories: int,
    n_rows: int,
) -> DataFrame:
    customer_events_df = (
        repartition_by_row_count(encoded_df, GRAIN, n_rows)
        .groupBy(*GRAIN)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(time, value, code, channel))) AS events"
            )
        )
    )
    codes_sql = f"sequence(0, {n_categories - 1})"
    values_sql = "filter(events, event -> event.code = code).value"
    return customer_events_df.selectExpr(
        *GRAIN,
        f"transform({codes_sql}, code -> bigint(size({values_sql}))) AS event_counts",
        f"transform({codes_sql}, code -> {ewma.of_array(values_sql)}) AS ewmas",
        "bigint(size(array_distinct(array_compact(events.channel)))) AS distinct_channels_30d",
    )


def _aggregate_in_chunks(
    encoded_df: DataFrame, ewma: ExponentialMovingAverage, n_categories: int
) -> DataFrame:
    def pivot_to_array(column: str) -> str:
        return f"array({', '.join(f'coalesce(max(if(code = {n}, {column}, NULL)), 0)' for n in range(n_categories))})"

    # Expand each event into one row for the EWMA and one for its channel, so both are computed in a single pass.
    stack_sql = "stack(2, code, time, value, NULL, NULL, NULL, 0D, channel) AS (code, time, value, channel)"
    stacked_df = encoded_df.selectExpr(*GRAIN, stack_sql).filter(
        "code IS NOT NULL OR time IS NULL"
    )
    return (
        ewma.in_chunks(stacked_df, [*GRAIN, "code", "channel"])
        .groupBy(*GRAIN)
        .agg(
            F.expr(f"{pivot_to_array('events')} AS event_counts"),
            F.expr(f"{pivot_to_array('average')} AS ewmas"),
            F.count("channel").alias("distinct_channels_30d"),
        )
    )


def _with_multiplier(rows: DataFrame, rules: Rules) -> DataFrame:
    settings = rules.engagement
    multiplier_sql = f"least({settings.min_multiplier}D + coalesce(ewma, 0), {settings.max_multiplier}D)"
    return rows.withColumn("multiplier", round_half_even(multiplier_sql, 3))


def _channel_multiplier(rules: Rules) -> str:
    settings = rules.engagement
    capped_channels_sql = (
        f"least(coalesce(distinct_channels_30d, 0), {settings.max_channels})"
    )
    return f"double(1 + {capped_channels_sql} * {settings.channel_bonus}BD)"


def compute_multipliers(summary: DataFrame, rules: Rules) -> DataFrame:
    """Compute the engagement and channel multipliers for every engaged customer and offer category."""
    category_metrics = F.arrays_zip(
        F.lit(rules.offer_categories), "event_counts", "ewmas"
    )
    exploded_df = summary.select(
        "*", F.inline(category_metrics).alias("offer_category", "event_count", "ewma")
    )
    return _with_multiplier(exploded_df, rules).selectExpr(
        *GRAIN,
        "offer_category",
        "event_count",
        "ewma",
        "multiplier",
        f"{_channel_multiplier(rules)} AS channel_multiplier",
    )


def channel_diversity(events: DataFrame, rules: Rules) -> DataFrame:
    """Compute the distinct channel count and channel multiplier for each recently engaged customer."""
    recent_df = filter_event_history(events).filter(
        f"days_ago <= {rules.engagement.channel_days}"
    )
    counts_df = recent_df.groupBy(*GRAIN).agg(
        F.count_distinct("channel").alias("distinct_channels_30d")
    )
    return counts_df.selectExpr(
        "*", f"{_channel_multiplier(rules)} AS channel_multiplier"
    )


def with_opportunity_score(recommendations: DataFrame, rules: Rules) -> DataFrame:
    """Weight each top event's score using the row's engagement summary columns, and round the event scores.

    A customer without a top event gets an ``opportunity_score`` of 0 and multipliers of 1.
    """
    category_indexes = {
        event.name: rules.offer_categories.index(event.offer_category)
        for event in rules.events
    }
    ewma_df = recommendations.withColumn(
        "ewma", F.get("ewmas", translate("top_event", category_indexes))
    )
    weighted_df = _with_multiplier(ewma_df, rules).selectExpr(
        "* EXCEPT (ewma, multiplier)",
        "nvl2(top_event, multiplier, 1D) AS engagement_multiplier",
        f"nvl2(top_event, {_channel_multiplier(rules)}, 1D) AS channel_multiplier",
    )
    opportunity_sql = f"least(coalesce(top_score, 0D) * engagement_multiplier * channel_multiplier, {MAX_SCORE}D)"
    rounded_scores = {name: F.round(name, 1) for name in rules.score_columns}
    return weighted_df.withColumns(
        {**rounded_scores, "opportunity_score": round_half_even(opportunity_sql, 1)}
    )


def customer_scores(recommendations: DataFrame, rules: Rules) -> DataFrame:
    """Build the customer score table."""
    return with_opportunity_score(recommendations, rules).selectExpr(
        *GRAIN,
        *rules.score_columns,
        "top_event",
        "engagement_multiplier",
        "channel_multiplier",
        "opportunity_score",
        "recommended_product",
        "conflict_flag",
        "arbitration_reason",
    )
