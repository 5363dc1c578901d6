"""Spend velocity: the z-score of a customer's latest spend against their own baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.dates import truncate_to_month
from cardpulse.functions.numbers import MONEY, money_sum, ratio_half_up, round_half_even
from cardpulse.operators.purchases import GRAIN, history
from cardpulse.rules import Rules

INSUFFICIENT_HISTORY = "Insufficient History"
HAS_SPENT = "array_max(month_spends) > 0"

# Maps an unrounded z-score to a velocity label.
_VELOCITY_LABEL_SQL = """CASE
    WHEN z > 2 THEN 'Strong Positive Anomaly'
    WHEN z > 1 THEN 'Moderate Increase'
    WHEN z >= -1 THEN 'Normal'
    WHEN z >= -2 THEN 'Declining'
    ELSE 'Strong Negative Anomaly' END"""

PERIOD_DAYS = 30
BASELINE_PERIODS = 6
MIN_ACTIVE_PERIODS = 2
IN_PERIODS = f"datediff(score_date, txn_date) < {PERIOD_DAYS * (BASELINE_PERIODS + 1)}"


def in_window_sql(rules: Rules) -> str:
    """Return a SQL predicate matching purchases in the monthly spend lookback window."""
    return f"txn_date >= add_months(score_date, -{rules.velocity.months})"


def monthly_spend(purchases: DataFrame, rules: Rules) -> DataFrame:
    """Compute the count, sum and mean of positive amounts per customer and calendar month in the lookback window."""
    return (
        history(purchases)
        .filter(f"amount > 0 AND {in_window_sql(rules)}")
        .groupBy(*GRAIN, truncate_to_month("txn_date").alias("month_start"))
        .agg(F.count("*").alias("txn_count"), money_sum().alias("monthly_spend"))
        .withColumn("avg_txn_value", ratio_half_up("monthly_spend", "txn_count", 22, 2))
    )


def build_monthly_aggregates(rules: Rules) -> list[Column]:
    """Build ``month_spends``: spend per calendar month in the window, starting with the score date's month."""
    months = range(rules.velocity.months + 1)
    return [
        F.array(
            *[money_sum(f"months_ago = {n} AND {in_window_sql(rules)}") for n in months]
        ).alias("month_spends")
    ]


def build_period_aggregates() -> list[Column]:
    """Build ``period_spends``: spend in the last 30 days and in each of the six preceding 30-day periods."""
    periods = range(BASELINE_PERIODS + 1)
    return [
        F.array(
            *[money_sum(f"days_ago div {PERIOD_DAYS} = {n}") for n in periods]
        ).alias("period_spends")
    ]


def _compare_to_baseline(df: DataFrame, sample: bool) -> DataFrame:
    """Score ``current_spend`` against the ``baseline`` array using the sample or population standard deviation.

    Adds ``periods``, ``total``, ``std_cents``, ``is_flat`` and ``z`` (0 for a constant baseline), plus
    ``baseline_mean`` and ``baseline_std`` rounded to two decimal places. Deviations from the mean are
    computed in whole cents and scaled by the number of periods to keep them exact. This ensures that a
    constant baseline has zero variance and a z-score of exactly 1 does not cross a label threshold.
    """

    def scaled_deviation_sql(spend_expr: str) -> str:
        return f"double((cast(periods AS decimal(4,0)) * {spend_expr} - total) * 100)"

    sum_squares_sql = f"aggregate(transform(baseline, spend -> {scaled_deviation_sql('spend')}), 0D, (acc, gap) -> acc + gap * gap)"
    stats_df = df.selectExpr(
        "*",
        "size(baseline) AS periods",
        f"aggregate(baseline, cast(0 AS {MONEY}), (acc, spend) -> cast(acc + spend AS {MONEY})) AS total",
    ).selectExpr(
        "*",
        f"sqrt({sum_squares_sql} / greatest(periods - {int(sample)}, 1)) AS spread",
        "spread = 0 AS is_flat",
        f"if(is_flat, 0D, {scaled_deviation_sql('current_spend')} / spread) AS z",
        "try_divide(spread, periods) AS std_cents",
        f"cast(cast(std_cents AS decimal(24,0)) * 0.01 AS {MONEY}) AS baseline_std",
    )
    return stats_df.withColumn(
        "baseline_mean", ratio_half_up("total", "periods", 22, 2)
    )


def velocity_weight(score_col: str, rules: Rules) -> Column:
    """Return the priority index multiplier for a velocity score, or 1 if the score is missing."""
    settings = rules.velocity
    weight_sql = (
        f"1 + coalesce(nanvl({score_col}, 0D), 0D) * {settings.weight_per_deviation}D"
    )
    return round_half_even(
        f"greatest(least({weight_sql}, {settings.max_weight}D), {settings.min_weight}D)",
        3,
    )


def with_velocity(summary: DataFrame, rules: Rules) -> DataFrame:
    """Score the latest active month in ``month_spends`` against earlier ones, or add nulls if none is active."""
    monthly_df = summary.selectExpr(
        "*",
        "array_remove(month_spends, 0) AS active",
        "bigint(size(active)) AS months_of_data",
        f"months_of_data >= {rules.velocity.min_months} AS has_history",
        "get(active, 0) AS current_spend",
        "slice(active, 2, if(has_history, size(active), 0)) AS baseline",
    )
    scored_df = _compare_to_baseline(monthly_df, sample=True).withColumn(
        "score", round_half_even("z", 4)
    )
    return scored_df.withColumn("weight", velocity_weight("score", rules)).selectExpr(
        *summary.columns,
        "current_spend",
        "baseline_mean",
        "baseline_std",
        "nvl2(current_spend, score, NULL) AS velocity_score",
        f"nvl2(current_spend, if(has_history, {_VELOCITY_LABEL_SQL}, '{INSUFFICIENT_HISTORY}'), NULL) AS velocity_label",
        "nvl2(current_spend, weight, NULL) AS velocity_weight",
        "months_of_data",
    )


def customer_velocity(summary: DataFrame, rules: Rules) -> DataFrame:
    """Build the velocity table for customers with spend in the lookback window."""
    return with_velocity(
        summary.filter(HAS_SPENT).select(*GRAIN, "month_spends"), rules
    ).drop("month_spends")


def _compare_to_prior_months(summary: DataFrame) -> DataFrame:
    monthly_df = summary.selectExpr(
        *GRAIN,
        "month_spends[0] AS current_spend",
        "array_remove(slice(month_spends, 2, size(month_spends)), 0) AS baseline",
    )
    return _compare_to_baseline(monthly_df, sample=False)


def compute_spend_baseline(summary: DataFrame, rules: Rules) -> DataFrame:
    """Compute baseline monthly spend before the score date's month for customers with enough active months."""
    stats_df = _compare_to_prior_months(summary).filter(
        f"periods >= {rules.velocity.min_months}"
    )
    return stats_df.selectExpr(
        *GRAIN,
        "baseline_mean",
        "baseline_std",
        "array_min(baseline) AS baseline_min",
        "array_max(baseline) AS baseline_max",
        "bigint(periods) AS months_in_baseline",
    )


def compute_calendar_velocity(summary: DataFrame) -> DataFrame:
    """Compute dashboard velocity by comparing the score date's month with all earlier active months."""
    stats_df = _compare_to_prior_months(summary).filter(
        "current_spend > 0 AND periods > 0"
    )
    return stats_df.selectExpr(
        *GRAIN,
        "current_spend",
        "baseline_mean",
        "baseline_std",
        "if(is_flat, NULL, round(z, 4)) AS velocity_z_score",
        f"if(is_flat, 'Stable Spender', {_VELOCITY_LABEL_SQL}) AS velocity_label",
    )


def compute_trailing_velocity(summary: DataFrame) -> DataFrame:
    """Compare the last 30 days with six prior 30-day periods, so a partial month is not mistaken for a decline."""
    periods_df = summary.filter("array_max(period_spends) > 0").selectExpr(
        *GRAIN,
        "period_spends[0] AS current_spend",
        f"slice(period_spends, 2, {BASELINE_PERIODS}) AS baseline",
        "size(array_remove(baseline, 0)) AS active_periods",
        f"active_periods >= {MIN_ACTIVE_PERIODS} AS has_history",
    )
    return _compare_to_baseline(periods_df, sample=True).selectExpr(
        *GRAIN,
        "current_spend",
        "active_periods",
        "double(total) / periods AS baseline_mean",
        "std_cents / 100 AS baseline_std",
        "if(has_history, z, 0D) AS velocity_score",
        f"if(has_history, {_VELOCITY_LABEL_SQL}, '{INSUFFICIENT_HISTORY}') AS velocity_label",
    )
