"""Dashboard tables. Each is built from the score tables of a single score date."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.numbers import ratio_half_up
from cardpulse.operators.priority import with_priority
from cardpulse.operators.ranking import with_position
from cardpulse.rules import Rules

HIGH_VALUE_SEGMENTS = ("Champions", "Loyal", "Cannot Lose")
URGENT_TIERS = ("IMMEDIATE", "HIGH")


def _apply_filters(df: DataFrame, **filters: Collection | None) -> DataFrame:
    """Filter rows to the given values for each column. ``None`` leaves a column unfiltered."""
    for column, values in filters.items():
        if values is not None:
            df = df.filter(F.col(column).isin(list(values)))
    return df


def _mean_score(column: str) -> Column:
    """Compute the exact mean of already rounded scores, rounded half-up to one decimal place."""
    return ratio_half_up(f"sum(bigint(rint({column} * 100)))", "100 * count(*)", 4, 1)


def count_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("customer_count"))


def label_distributions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count customers per label. ``tables`` maps each label column to the table that contains it."""
    count_dfs = [
        count_by(table, F.lit(column).alias("dimension"), F.col(column).alias("label"))
        for column, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def segment_event_summary(priority_df: DataFrame) -> DataFrame:
    """Compute customer count, mean priority and mean opportunity score per RFM segment and life event."""
    flagged_df = priority_df.filter("top_event IS NOT NULL AND rfm_segment IS NOT NULL")
    return flagged_df.groupBy(
        "rfm_segment", F.col("top_event").alias("life_event")
    ).agg(
        F.count("*").alias("customer_count"),
        _mean_score("priority_index").alias("avg_priority_index"),
        _mean_score("life_event_score").alias("avg_life_event_score"),
    )


def segment_event_matrix(priority_df: DataFrame, rules: Rules) -> DataFrame:
    """Pivot mean priority to one row per RFM segment and one column per life event, filling empty cells with 0."""
    pivot_columns = [
        F.max(
            F.when(F.col("life_event") == event, F.col("avg_priority_index")).otherwise(
                F.expr("0.0")
            )
        ).alias(event)
        for event in rules.event_names
    ]
    by_segment = segment_event_summary(priority_df).groupBy("rfm_segment")
    return by_segment.agg(
        *pivot_columns, F.sum("customer_count").alias("customer_count")
    )


def top_priority_customers(
    engine_results: DataFrame, rules: Rules, limit: int = 50
) -> DataFrame:
    """Add priority to the engine results, then apply :func:`get_top_priority_customers`."""
    return get_top_priority_customers(with_priority(engine_results, rules), limit)


def get_top_priority_customers(priority_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most urgent high-value customers approaching a life event, breaking ties by customer id."""
    flagged_df = priority_df.filter("top_event IS NOT NULL AND months_of_data > 0")
    return (
        _apply_filters(
            flagged_df, segment=HIGH_VALUE_SEGMENTS, action_tier=URGENT_TIERS
        )
        .select(
            "customer_id",
            "city",
            "card_type",
            "segment",
            "rfm_combined",
            "top_event",
            "opportunity_score",
            "velocity_label",
            "priority_index",
            "action_tier",
            "recommended_product",
        )
        .orderBy(F.desc("priority_index"), "customer_id")
        .limit(limit)
    )


def customer_evidence(
    scores: DataFrame,
    rules: Rules,
    customer_ids: Collection[int] | None = None,
    cohorts: Collection[str] | None = None,
) -> DataFrame:
    """Return event scores, top event and arbitration reason per customer. ``scores`` must include ``spend_cohort``."""
    return _apply_filters(
        scores, customer_id=customer_ids, spend_cohort=cohorts
    ).selectExpr(
        "customer_id",
        "spend_cohort",
        *[f"round({name}, 1) AS {name}" for name in rules.score_columns],
        "top_event",
        "conflict_flag",
        "arbitration_reason",
    )


def product_distribution(recommendations: DataFrame) -> DataFrame:
    """Count customers per recommended product and compute their share of all recommendations."""
    counts_df = count_by(
        recommendations.filter("top_event IS NOT NULL"),
        "score_date",
        "recommended_product",
        "top_event",
    )
    total_customers = F.sum("customer_count").over(Window.partitionBy("score_date"))
    return counts_df.withColumn(
        "share", F.col("customer_count") / total_customers
    ).drop("score_date")


def rank_leads(
    scored_customers: DataFrame,
    events: Collection[str] | None = None,
    products: Collection[str] | None = None,
) -> DataFrame:
    """Rank leads within each product by descending opportunity score, breaking ties by customer id."""
    flagged_df = _apply_filters(
        scored_customers.filter("top_event IS NOT NULL"),
        top_event=events,
        recommended_product=products,
    )
    leads_df = flagged_df.select(
        "customer_id",
        "age",
        "city",
        "card_type",
        "top_event",
        "recommended_product",
        "opportunity_score",
        "channel_multiplier",
    )
    ranked_df = with_position(
        leads_df, ["recommended_product"], [F.desc("opportunity_score"), "customer_id"]
    )
    return ranked_df.withColumnRenamed("position", "lead_rank")
