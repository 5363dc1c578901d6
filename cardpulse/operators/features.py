"""Spending signals for life-event detection, computed in one aggregation per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import translate
from cardpulse.functions.numbers import money_sum, ratio_half_up
from cardpulse.functions.text import normalize_city
from cardpulse.operators.consent import get_consenting_customers
from cardpulse.operators.ranking import equal_ends, compute_exact_cuts, assign_group
from cardpulse.rules import CategoryFeature, Rules

COHORTS = ("LOW", "MEDIUM", "HIGH")

RECENT_DAYS = 30
QUARTER_DAYS = 90
SPIKE_FACTOR = 2
SPIKE_BASELINE_PERIODS = 3


def encode(
    transactions: DataFrame,
    categories: DataFrame,
    rules: Rules,
    city_start_date: date = date.min,
) -> DataFrame:
    """Add ``category_code`` and ``city_code``, the numeric encodings of category and city used by the aggregates.

    Fixed-width values keep shuffled rows small and let Spark use a hash aggregate instead of a sort aggregate.
    A feature category missing from ``categories`` gets a null code, because cleaning would recode it.
    Purchases before ``city_start_date`` get a null ``city_code``, so callers can skip those too old to matter.
    """
    category_lookup_df = categories.select(
        F.col("category_name").alias("merchant_category"),
        translate("category_name", _category_codes(rules)).alias("category_code"),
    )
    encoded_df = transactions.join(
        category_lookup_df.dropna().distinct(), "merchant_category", "left"
    )
    city_code = F.when(
        F.expr(f"txn_date >= DATE '{city_start_date}'"), _hash_city("txn_city")
    )
    return encoded_df.withColumn("city_code", city_code)


def preaggregate_purchases(purchases: DataFrame) -> DataFrame:
    """Pre-aggregate encoded purchases to the grain the signals need. ``txn_count`` is the purchase count per row."""
    grouped = purchases.groupBy("customer_id", "txn_date", "category_code", "city_code")
    return grouped.agg(money_sum().alias("amount"), F.count("*").alias("txn_count"))


def _category_codes(rules: Rules) -> dict[str, int]:
    return {feature.category: code for code, feature in enumerate(rules.features)}


def _hash_city(column: str) -> Column:
    """Return a 64-bit hash of the normalized city. Hashes are only compared within a single customer."""
    return F.when(F.isnotnull(column), F.xxhash64(normalize_city(F.col(column))))


def build_aggregates(rules: Rules, weight: str = "1") -> list[Column]:
    """Build the aggregates required by :func:`with_signals`. Each encoded row represents ``weight`` purchases."""
    codes = _category_codes(rules)
    return [
        *[
            _build_category_aggregate(feature, codes[feature.category], weight).alias(
                feature.name
            )
            for feature in rules.features
        ],
        money_sum(f"days_ago <= {RECENT_DAYS}").alias("recent_spend"),
        money_sum(f"days_ago > {RECENT_DAYS} AND days_ago <= {QUARTER_DAYS}").alias(
            "earlier_spend"
        ),
        F.expr(
            f"count(DISTINCT if(days_ago <= {QUARTER_DAYS}, city_code, NULL)) AS cities"
        ),
    ]


def _build_category_aggregate(
    feature: CategoryFeature, code: int, weight: str
) -> Column:
    in_window = f"category_code = {code} AND days_ago <= {feature.days}"
    if feature.kind == "spend":
        return money_sum(in_window)
    if feature.kind == "count":
        return F.expr(f"sum(if({in_window}, {weight}, 0))")
    if feature.kind == "flag":
        return F.expr(f"max(if({in_window}, 1, 0))")
    if feature.kind == "new_city":
        # At least one city differs from the home city if and only if the min or max code does.
        return F.expr(
            f"array(min(if({in_window}, city_code, NULL)), max(if({in_window}, city_code, NULL)))"
        )
    in_baseline = f"category_code = {code} AND days_ago > {feature.days} AND days_ago <= {_feature_lookback_days(feature)}"
    return (
        money_sum(in_window) * SPIKE_BASELINE_PERIODS
        > money_sum(in_baseline) * SPIKE_FACTOR
    ).cast("int")


def _feature_lookback_days(feature: CategoryFeature) -> int:
    return (
        feature.days * (1 + SPIKE_BASELINE_PERIODS)
        if feature.kind == "spike"
        else feature.days
    )


def lookback_days(rules: Rules) -> int:
    """Return the longest lookback window in days. Older purchases do not affect any signal."""
    return max(QUARTER_DAYS, *map(_feature_lookback_days, rules.features))


def signal_columns(rules: Rules) -> list[str]:
    return [
        *[feature.name for feature in rules.features],
        "spend_growth_3m",
        "distinct_cities_90d",
    ]


def with_signals(summary: DataFrame, customers: DataFrame, rules: Rules) -> DataFrame:
    """Derive the final :func:`signal_columns` from a purchase summary and add the ``consents`` flag.

    Growth compares the last 30 days with the monthly average of the preceding 60 days.
    """
    home_cities_df = get_consenting_customers(customers).select(
        "customer_id", _hash_city("city").alias("home_city"), "opted_out"
    )
    new_city_flags = {
        name: F.expr(f"if({name}[0] != home_city OR {name}[1] != home_city, 1, 0)")
        for name in (
            feature.name for feature in rules.features if feature.kind == "new_city"
        )
    }
    growth = ratio_half_up("2 * recent_spend - earlier_spend", "earlier_spend", 24, 4)
    signals_df = summary.join(home_cities_df, "customer_id", "left").withColumns(
        {
            **new_city_flags,
            "spend_growth_3m": F.coalesce(growth, F.lit(0)),
            "distinct_cities_90d": F.expr("greatest(cities, 1)"),
            "consents": F.isnotnull("opted_out"),
        }
    )
    return signals_df.drop(
        "home_city", "opted_out", "recent_spend", "earlier_spend", "cities"
    )


def cohort_aggregates() -> list[Column]:
    """Build the purchase aggregates required by :func:`with_spend_cohort`."""
    return [money_sum().alias("total_spend")]


def with_spend_cohort(summary: DataFrame) -> DataFrame:
    """Add ``spend_cohort``, each buyer's lifetime spend tercile per score date. Pass a materialized DataFrame."""
    cuts = compute_exact_cuts(summary, ["total_spend"], len(COHORTS), equal_ends)
    return summary.withColumn(
        "spend_cohort",
        F.element_at(F.lit(list(COHORTS)), assign_group("total_spend", cuts)),
    )


def customer_features(signals: DataFrame, rules: Rules) -> DataFrame:
    """Build the customer feature table. ``signals`` must include ``spend_cohort``."""
    return signals.selectExpr(
        "customer_id",
        "score_date AS feature_date",
        *[feature.name for feature in rules.features],
        "spend_growth_3m",
        "spend_cohort",
        "distinct_cities_90d",
    )


def compute_signal_recency(tagged_purchases: DataFrame) -> DataFrame:
    """Return the latest purchase date per customer and merchant ``life_event_tag``."""
    return tagged_purchases.groupBy("customer_id", "life_event_tag").agg(
        F.max("txn_date").alias("latest_date")
    )
