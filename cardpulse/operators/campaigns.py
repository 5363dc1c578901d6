"""A/B campaigns: group assignment, conversion attribution and uplift reporting."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.columns import make_struct, translate
from cardpulse.functions.numbers import MONEY, money_sum, safe_rate
from cardpulse.operators.purchases import GRAIN
from cardpulse.operators.skew import Split, repartition_by_row_count, skewed_lookup_join
from cardpulse.rules import Rules

TREATMENT, CONTROL = GROUPS = ("treatment", "control")
CRITICAL_Z = 1.96

OFFER_DAY = "coalesce(date(offer_sent_at), score_date)"
OUTCOME_COLUMNS = (
    "purchased",
    "first_purchase_date",
    "days_to_purchase",
    "window_spend",
)
ATTRIBUTION_COLUMNS = (
    "conversion_id",
    "customer_id",
    "top_event",
    "group_type",
    *OUTCOME_COLUMNS,
)


def assign_groups(recommendations: DataFrame, rules: Rules) -> DataFrame:
    """Create one offer per customer with a life event and assign it to the treatment or control group.

    Assignment hashes the seed, date and customer, so it is stable across reruns and independent of other rows.
    """
    settings = rules.campaign
    draw = f"bigint(conv(left(md5(concat_ws(':', {settings.seed}, score_date, customer_id)), 8), 16, 10)) / {2**32}"
    group = f"if({draw} < {settings.treatment_share}D, '{TREATMENT}', '{CONTROL}') AS group_type"
    return recommendations.filter("top_event IS NOT NULL").selectExpr(
        *GRAIN, "top_event", "recommended_product", group
    )


def build_campaign_offers(
    recommendations: DataFrame, score_date: date, rules: Rules
) -> DataFrame:
    """Build the offers for one campaign date, with their group assignment and send time."""
    sent_at = datetime.combine(score_date, time(rules.campaign.send_hour))
    return assign_groups(recommendations, rules).withColumn(
        "offer_sent_at", F.expr(f"TIMESTAMP_NTZ '{sent_at}'")
    )


def daily_event_spend(purchases: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum positive amounts into ``spend`` per customer, life event and day, using each purchase's own category."""
    tags = categories.selectExpr(
        "category_name AS merchant_category", "life_event_tag AS top_event"
    ).distinct()
    tagged = purchases.filter("amount > 0").join(tags, "merchant_category")
    return tagged.groupBy(
        "customer_id", "top_event", F.col("txn_date").alias("day")
    ).agg(money_sum().alias("spend"))


def attribute_raw_purchases(
    offers: DataFrame, purchases: Split, categories: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate individual purchases to daily spend, then apply :func:`attribute_purchases`.

    Non-skewed customers are aggregated within their existing partitions.
    """
    daily_spend = purchases.transform(
        lambda df: daily_event_spend(df, categories)
    ).union()
    return attribute_purchases(offers, daily_spend, rules, purchases.n_rows)


def attribute_purchases(
    offers: DataFrame, daily_spend: DataFrame, rules: Rules, n_rows: int = 0
) -> DataFrame:
    """Add each offer's outcome, based on the customer's spend on its life event in the attribution window.

    Offer days and purchase days are unioned into one daily timeline per customer and event. A
    forward-looking window from each offer day avoids joining offers to individual purchases.
    ``n_rows``, an approximate upper bound on the spend rows, is used to limit how many rows each task sorts.
    ``offers`` is read several times, so pass a materialized DataFrame.
    """
    join_keys = ["customer_id", "top_event", "day"]
    dated_offers = offers.withColumn("day", F.expr(OFFER_DAY))
    window = (
        Window.partitionBy(*join_keys[:2])
        .orderBy(F.unix_date("day"))
        .rangeBetween(1, rules.campaign.window_days)
    )
    timeline = (
        dated_offers.select(*join_keys)
        .distinct()
        .unionByName(daily_spend, allowMissingColumns=True)
    )
    outcomes = (
        repartition_by_row_count(timeline, join_keys[:2], n_rows)
        .withColumns(
            {
                "first_purchase_date": F.min(F.expr("nvl2(spend, day, NULL)")).over(
                    window
                ),
                "spend_ahead": F.sum("spend").over(window),
            }
        )
        .filter("spend IS NULL AND spend_ahead IS NOT NULL")
    )
    return skewed_lookup_join(dated_offers, outcomes, join_keys).selectExpr(
        *offers.columns,
        "int(first_purchase_date IS NOT NULL) AS purchased",
        "first_purchase_date",
        "datediff(first_purchase_date, day) AS days_to_purchase",
        f"cast(coalesce(spend_ahead, 0) AS {MONEY}) AS window_spend",
    )


def with_empty_outcomes(offers: DataFrame) -> DataFrame:
    """Add default no-purchase outcomes, as :func:`attribute_purchases` would on the day the offers are sent."""
    defaults = [
        "0 AS purchased",
        "date(NULL) AS first_purchase_date",
        "int(NULL) AS days_to_purchase",
    ]
    return offers.selectExpr("*", *defaults)


def to_conversions(attributed: DataFrame) -> DataFrame:
    """Project attributed offers to the schema of the campaign outcome table."""
    return attributed.selectExpr(
        "conversion_id",
        *GRAIN,
        "top_event",
        "recommended_product",
        "offer_sent_at",
        "purchased AS converted",
        "cast(first_purchase_date AS timestamp_ntz) AS converted_at",
        "days_to_purchase AS conversion_window_days",
        "group_type",
    )


def with_is_final(offers: DataFrame, as_of: date, rules: Rules) -> DataFrame:
    """Add ``is_final``: whether an offer has converted or its attribution window has closed by ``as_of``."""
    is_final = f"converted = 1 OR datediff(DATE '{as_of}', score_date) >= {rules.campaign.window_days} AS is_final"
    return offers.selectExpr("* EXCEPT (group_type)", is_final, "group_type")


def _incremental_spend(rules: Rules, condition: str = "true") -> Column:
    """Sum the expected yearly incremental spend of converted offers that match ``condition``."""
    increment = translate(
        "top_event", {event.name: event.yearly_increment for event in rules.events}, 0
    )
    return F.coalesce(
        F.sum(F.when(F.expr(f"converted = 1 AND {condition}"), increment)), F.lit(0)
    ).cast(MONEY)


def _projected_spend(spend_column: str, rules: Rules) -> Column:
    """Extrapolate spend to a full rollout in which the control group also receives offers."""
    return F.expr(
        f"cast({spend_column} / {rules.campaign.treatment_share}BD AS {MONEY}) AS projected_spend"
    )


def group_counts() -> list[Column]:
    """Build aggregates that count offers and conversions in the treatment and control groups."""
    return [
        F.expr(f"count_if(group_type = '{group}' AND {condition}) AS {group}_{name}")
        for group in GROUPS
        for name, condition in (("offers", "true"), ("conversions", "converted = 1"))
    ]


def with_uplift(counts: DataFrame) -> DataFrame:
    """Add both groups' conversion rates and the treatment's relative ``uplift`` to :func:`group_counts`."""
    rates = counts.withColumns(
        {
            f"{group}_rate": safe_rate(f"{group}_conversions", f"{group}_offers")
            for group in GROUPS
        }
    )
    return rates.withColumn(
        "uplift", safe_rate(F.expr("treatment_rate - control_rate"), "control_rate")
    )


def conversion_stats(offers: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate offers, conversions and incremental spend per campaign date, group and life event."""
    return offers.groupBy("score_date", "group_type", "top_event").agg(
        F.count("*").alias("offers"),
        F.expr("count_if(converted = 1) AS conversions"),
        _incremental_spend(rules).alias("incremental_spend"),
    )


def event_precision(offers: DataFrame, rules: Rules) -> DataFrame:
    """Compare the treatment conversion rate per campaign date and life event with the event's precision target."""

    def build_counts(event_name: str) -> dict[str, Column]:
        is_targeted = (F.col("top_event") == event_name) & (
            F.col("group_type") == TREATMENT
        )
        return {
            "offers": F.count_if(is_targeted),
            "conversions": F.count_if(is_targeted & F.expr("converted = 1")),
        }

    events = [
        make_struct(top_event=e.name, **build_counts(e.name), target=e.precision_target)
        for e in rules.events
    ]
    return (
        offers.groupBy("score_date")
        .agg(F.array(*events).alias("events"))
        .selectExpr("score_date", "inline(events)")
        .withColumn("precision_rate", safe_rate("conversions", "offers"))
        .select(
            "score_date",
            "top_event",
            "offers",
            "conversions",
            "precision_rate",
            "target",
        )
        .withColumn(
            "meets_target",
            F.expr(
                "offers > 0 AND conversions >= offers * cast(target AS decimal(9,8))"
            ),
        )
    )


def ab_uplift(offers: DataFrame, rules: Rules) -> DataFrame:
    """Compute conversion rates, uplift and the treatment group's incremental spend per campaign date."""
    spend = _incremental_spend(rules, f"group_type = '{TREATMENT}'").alias("spend")
    report = with_uplift(offers.groupBy("score_date").agg(*group_counts(), spend))
    return report.select(
        "*", F.col("spend").alias("incremental_spend"), _projected_spend("spend", rules)
    ).drop("spend")


def aggregate_spend_by_event(offers: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate treatment conversions and their yearly incremental spend per life event, across all campaigns."""
    treatment_offers = offers.filter(F.col("top_event").isin(rules.event_names)).filter(
        f"group_type = '{TREATMENT}'"
    )
    totals = treatment_offers.groupBy("top_event").agg(
        F.expr("count_if(converted = 1) AS conversions"),
        _incremental_spend(rules).alias("incremental_spend"),
    )
    return totals.select("*", _projected_spend("incremental_spend", rules))


def executive_kpis(offers: DataFrame, rules: Rules) -> DataFrame:
    """Return one row of KPIs across all campaigns. Unlike :func:`ab_uplift`, spend includes the control group."""
    totals = with_uplift(
        offers.agg(*group_counts(), _incremental_spend(rules).alias("realized_spend"))
    )
    projected = _projected_spend("realized_spend", rules)
    return totals.select(
        "realized_spend", projected, "treatment_rate", "control_rate", "uplift"
    )


def compute_ab_significance(offers: DataFrame) -> DataFrame:
    """Run a two-sided pooled z-test of the treatment and control conversion rates for each life event."""
    counts = with_uplift(
        offers.filter("top_event IS NOT NULL").groupBy("top_event").agg(*group_counts())
    )
    results = counts.selectExpr(
        "top_event",
        "treatment_offers",
        "control_offers",
        "treatment_rate",
        "control_rate",
        "try_divide(treatment_conversions + control_conversions, treatment_offers + control_offers) AS pooled",
        "sqrt(pooled * (1 - pooled) * (try_divide(1, treatment_offers) + try_divide(1, control_offers))) AS error",
        "try_divide(treatment_rate - control_rate, error) AS z_score",
        f"coalesce(abs(z_score) > {CRITICAL_Z}D, false) AS is_significant",
    )
    return results.drop("pooled", "error")


def ab_balance(offers: DataFrame, rules: Rules) -> DataFrame:
    """Measure sample ratio mismatch per campaign date and count the customers assigned to both groups."""
    target = f"{rules.campaign.treatment_share}D"
    customers = offers.groupBy(*GRAIN).agg(
        *[F.expr(f"max(group_type = '{name}') AS in_{name}") for name in GROUPS]
    )
    group_sizes = customers.groupBy("score_date").agg(
        F.expr("count_if(in_treatment AND NOT in_control) AS treatment_customers"),
        F.expr("count_if(in_control AND NOT in_treatment) AS control_customers"),
        F.expr("count_if(in_treatment AND in_control) AS customers_in_both"),
    )
    sample_size = "(treatment_customers + control_customers)"
    return group_sizes.selectExpr(
        "*",
        f"try_divide(treatment_customers, {sample_size}) AS treatment_share",
        f"try_divide((treatment_share - {target}) * sqrt({sample_size}), sqrt({target} * (1 - {target}))) AS z_score",
    )


def time_to_convert(offers: DataFrame) -> DataFrame:
    """Count conversions per life event and week since the offer, with their cumulative share."""
    converted = offers.filter(
        "converted = 1 AND conversion_window_days >= 0 AND top_event IS NOT NULL"
    )
    week = F.expr("int(greatest(ceil(conversion_window_days / 7), 1)) AS week")
    window = Window.partitionBy("top_event")
    cumulative_share = F.sum("conversions").over(window.orderBy("week")) / F.sum(
        "conversions"
    ).over(window)
    return (
        converted.groupBy("top_event", week)
        .agg(F.count("*").alias("conversions"))
        .withColumn("share_by_then", cumulative_share)
    )


def backtest_event_rules(
    scored: DataFrame, daily_spend: DataFrame, score_date: date, rules: Rules
) -> DataFrame:
    """Compute the precision and recall of each event's rule on a past date, against subsequent purchases."""
    window_spend = daily_spend.filter(
        F.datediff("day", F.lit(score_date)).between(1, rules.campaign.window_days)
    )
    buyers = window_spend.groupBy("customer_id").agg(
        *[
            F.max(F.col("top_event") == event.name).alias(
                f"{event.score_column}_bought"
            )
            for event in rules.events
        ]
    )
    confusion_cells = {
        "true_positives": (True, True),
        "false_positives": (True, False),
        "false_negatives": (False, True),
        "true_negatives": (False, False),
    }

    def build_confusion_matrix(score: str, threshold: float) -> dict[str, Column]:
        return {
            name: F.expr(
                f"count_if(({score} >= {threshold}) = {predicted} AND ({score}_bought <=> true) = {actual})"
            )
            for name, (predicted, actual) in confusion_cells.items()
        }

    events = [
        make_struct(
            life_event=e.name, **build_confusion_matrix(e.score_column, e.threshold)
        )
        for e in rules.events
    ]
    counts = scored.join(buyers, "customer_id", "left").agg(
        F.array(*events).alias("events")
    )
    return counts.selectExpr("inline(events)").withColumns(
        {
            "precision_rate": safe_rate(
                "true_positives", F.expr("true_positives + false_positives")
            ),
            "recall_rate": safe_rate(
                "true_positives", F.expr("true_positives + false_negatives")
            ),
        }
    )
