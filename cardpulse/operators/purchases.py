"""Select the completed transactions used by all scoring engines and aggregate them as of a score date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.numbers import MONEY, money_sum
from cardpulse.operators.consent import get_consenting_customers, filter_by_consent
from cardpulse.operators.skew import Split, lookup_join

GRAIN = ["customer_id", "score_date"]

IS_COMPLETED = "lower(status) = 'completed'"
IS_ATTRIBUTABLE = "customer_id IS NOT NULL AND amount IS NOT NULL"


def filter_eligible(transactions: DataFrame) -> DataFrame:
    """Filter cleaned transactions to completed ones with a non-null customer and amount."""
    return transactions.filter(f"{IS_COMPLETED} AND {IS_ATTRIBUTABLE}")


def with_eligibility_flags(purchases: Split, customers: DataFrame) -> DataFrame:
    """Add the ``is_positive`` and ``is_consenting`` flags, which only some engines require."""
    consent = get_consenting_customers(customers).selectExpr(
        "customer_id", "true AS consents"
    )
    joined = purchases.join(consent, "left").union()
    return joined.selectExpr(
        "* EXCEPT (consents)",
        "amount > 0 AS is_positive",
        "consents <=> true AS is_consenting",
    )


def with_score_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add ``score_date``, repeating each row once per distinct date."""
    score_dates = sorted(set(dates))
    return df.withColumn(
        "score_date",
        (
            F.lit(score_dates[0])
            if len(score_dates) == 1
            else F.explode(F.lit(score_dates))
        ),
    )


def history(purchases: DataFrame) -> DataFrame:
    """Keep purchases on or before their ``score_date`` and add their age in days and calendar months."""
    return purchases.filter("txn_date <= score_date").selectExpr(
        "*",
        "datediff(score_date, txn_date) AS days_ago",
        "12 * (year(score_date) - year(txn_date)) + month(score_date) - month(txn_date) AS months_ago",
    )


def summarise_purchases(purchases: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate purchases made on or before each score date to one row per customer and score date.

    Each engine exposes its aggregates as a list, so any combination of engines can share a single pass.
    """
    return history(purchases).groupBy(*GRAIN).agg(*aggregates)


def rolling_category_spend(purchases: Split, days: int = 90) -> DataFrame:
    """Add the customer's rolling category spend, from ``days`` days before each purchase through its date.

    The total is the difference of two running sums, so it takes one pass. For hot customer keys the sums run
    over daily totals, which limits each window partition to one row per day.
    """
    output_col = f"rolling_{days}d_spend"
    day_key = ["customer_id", "merchant_category", "txn_date"]
    running_window = Window.partitionBy(*day_key[:2]).orderBy(F.unix_date("txn_date"))
    expired_window = running_window.rangeBetween(Window.unboundedPreceding, -days - 1)
    total = (
        F.sum("amount").over(running_window)
        - F.coalesce(F.sum("amount").over(expired_window), F.lit(0))
    ).cast(MONEY)

    daily_totals = purchases.heavy.groupBy(*day_key).agg(money_sum().alias("amount"))
    hot_purchases = lookup_join(
        purchases.heavy, daily_totals.select(*day_key, total.alias(output_col)), day_key
    )
    return purchases.ordinary.withColumn(output_col, total).unionByName(hot_purchases)


def estimate_spend_percentiles(
    purchases: DataFrame, customers: DataFrame, days: int = 90
) -> DataFrame:
    """Compute approximate percentiles of consenting customers' spend per category over the last ``days`` days."""
    recent = history(purchases).filter(f"amount > 0 AND days_ago <= {days}")
    totals = recent.groupBy("customer_id", "merchant_category").agg(
        money_sum().alias("spend")
    )
    return (
        filter_by_consent(totals, customers)
        .groupBy("merchant_category")
        .agg(
            F.count("*").alias("customer_count"),
            F.approx_percentile("spend", [0.5, 0.9, 0.99]).alias("p"),
            F.max("spend").alias("max_spend"),
        )
        .selectExpr(
            "merchant_category",
            "customer_count",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_spend",
        )
    )
