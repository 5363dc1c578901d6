"""Score and segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.columns import first_match
from cardpulse.functions.numbers import money_sum, ratio_half_up
from cardpulse.operators.consent import get_consenting_customers
from cardpulse.operators.purchases import GRAIN
from cardpulse.operators.ranking import (
    Cuts,
    GroupEnds,
    compute_exact_cuts,
    assign_group,
    quantile_ends,
)
from cardpulse.operators.skew import lookup_join

NUM_GROUPS = 5
MEASURES = ("recency_days", "frequency", "monetary")
UNSCORED = "Unscored"

# The nine segments, defined by R and F score. The first matching rule applies.
SEGMENTS = (
    ("Champions", "r_score = 5 AND f_score = 5"),
    ("Cannot Lose", "r_score <= 2 AND f_score >= 4"),
    ("Loyal", "f_score >= 4"),
    ("New Customer", "r_score >= 4 AND f_score = 1"),
    ("Potential Loyalist", "r_score >= 4"),
    ("At Risk", "f_score = 3"),
    ("Promising", "r_score = 3"),
    ("Lost", "r_score = 1 AND f_score = 1"),
    ("Hibernating", "r_score <= 2"),
)


def aggregates() -> list[Column]:
    """Return the purchase aggregates for the three RFM measures. Only positive amounts count."""
    return [
        F.expr("bigint(min(if(amount > 0, days_ago, NULL))) AS recency_days"),
        F.expr("count_if(amount > 0) AS frequency"),
        money_sum().alias("monetary"),
    ]


def buyers(summary: DataFrame) -> DataFrame:
    """Return recency, purchase count and lifetime spend for customers with at least one purchase."""
    last_txn_date = "date_sub(score_date, int(recency_days)) AS last_txn_date"
    return summary.filter("frequency > 0").selectExpr(*GRAIN, last_txn_date, *MEASURES)


def compute_quintile_cuts(
    measures_df: DataFrame, group_ends: GroupEnds = quantile_ends
) -> Cuts:
    """Compute each measure's quintile boundaries among buyers per score date. Pass a materialized DataFrame."""
    return compute_exact_cuts(measures_df, MEASURES, NUM_GROUPS, group_ends)


def segment() -> Column:
    """Return the segment name for a row's ``r_score`` and ``f_score``."""
    return first_match([(F.expr(condition), name) for name, condition in SEGMENTS])


def with_rfm(summary: DataFrame, cuts: Cuts) -> DataFrame:
    """Score each measure from 1 to 5, where 5 is best, and assign the segment. Non-buyers get nulls."""
    is_buyer = F.expr("frequency > 0")
    recency, frequency, monetary = (
        F.when(is_buyer, assign_group(measure, cuts)) for measure in MEASURES
    )
    scored = summary.withColumns(
        {"r_score": NUM_GROUPS + 1 - recency, "f_score": frequency, "m_score": monetary}
    )
    return scored.withColumns(
        {
            "rfm_score": F.expr("string(100 * r_score + 10 * f_score + m_score)"),
            "rfm_combined": F.expr("r_score + f_score + m_score"),
            "segment": segment(),
        }
    )


def customer_rfm(measures_df: DataFrame, cuts: Cuts) -> DataFrame:
    """Build the customer RFM table."""
    return with_rfm(measures_df.select(*GRAIN, *MEASURES), cuts)


def summarise_segments(scored: DataFrame) -> DataFrame:
    """Compute each segment's customer count, percentage of the total and average RFM measures."""
    totals = scored.groupBy("score_date", "segment").agg(
        F.count("*").alias("customer_count"),
        *[F.sum(measure).alias(measure) for measure in MEASURES],
    )
    return totals.withColumn(
        "everyone", F.sum("customer_count").over(Window.partitionBy("score_date"))
    ).select(
        "score_date",
        "segment",
        "customer_count",
        ratio_half_up("monetary", "customer_count", 22, 0).alias("avg_monetary"),
        ratio_half_up("recency_days", "customer_count", 12, 0).alias(
            "avg_recency_days"
        ),
        ratio_half_up("frequency", "customer_count", 18, 1).alias("avg_frequency"),
        ratio_half_up("100 * customer_count", "everyone", 4, 1).alias("pct_of_total"),
    )


def reconcile_scores(
    measures_df: DataFrame, job_cuts: Cuts, dashboard_cuts: Cuts
) -> DataFrame:
    """Count buyers by measure and by the pair of scores they get from the job and dashboard cuts."""
    job_scores = with_rfm(measures_df, job_cuts).withColumnsRenamed(
        {f"{prefix}_score": f"{prefix}_job" for prefix in "rfm"}
    )
    stack_args = ", ".join(
        f"'{prefix.upper()}', {prefix}_job, {prefix}_score" for prefix in "rfm"
    )
    return (
        with_rfm(job_scores, dashboard_cuts)
        .selectExpr(f"stack(3, {stack_args}) AS (measure, job_score, dashboard_score)")
        .groupBy("measure", "job_score", "dashboard_score")
        .agg(F.count("*").alias("customer_count"))
    )


def segment_migration(scored: DataFrame) -> DataFrame:
    """Compute the count and share of customer segment transitions between consecutive score dates."""
    prev_segment = F.lag("segment", default=UNSCORED).over(
        Window.partitionBy("customer_id").orderBy("score_date")
    )
    transitions = (
        scored.select(
            "score_date",
            prev_segment.alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .groupBy("score_date", "from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"))
    )
    from_segment_total = F.sum("customer_count").over(
        Window.partitionBy("score_date", "from_segment")
    )
    return transitions.withColumn("share", F.col("customer_count") / from_segment_total)


def redemptions_by_segment(
    redemptions: DataFrame, customers: DataFrame, scored: DataFrame
) -> DataFrame:
    """Aggregate consenting customers' redemptions, points and dollar value by segment and redemption category."""
    segments = (
        get_consenting_customers(customers)
        .join(scored, "customer_id", "left")
        .select("customer_id", "segment")
    )
    per_customer = redemptions.groupBy("customer_id", "redemption_category").agg(
        F.count("*").alias("redemptions"),
        F.sum("points_redeemed").alias("points"),
        money_sum(amount="dollar_value").alias("value"),
    )
    return (
        lookup_join(per_customer, segments, ["customer_id"], "inner")
        .groupBy("segment", "redemption_category")
        .agg(
            F.expr("sum(redemptions) AS redemption_count"),
            F.expr("count(*) AS customer_count"),
            F.expr("coalesce(sum(points), 0) AS total_points"),
            F.expr("cast(sum(value) AS decimal(22,2)) AS total_value"),
        )
    )
