"""Forecast each customer's spend for the next year and the incremental spend from their recommended product.

A Poisson regression predicts next-year spend from one year of purchases, using both the current and legacy
ledgers. A second model is trained as of one year earlier, so that the forecast can be backtested against actual
spend.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import total, translate
from cardpulse.functions.numbers import money_sum
from cardpulse.operators import campaigns
from cardpulse.operators.consent import get_consenting_customers
from cardpulse.operators.purchases import GRAIN, filter_eligible, with_score_dates
from cardpulse.plans.inputs import Inputs, get_cleaned_feeds
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.scratch import (
    discards_scratch,
    materialize,
    create_small_dataframe,
)
from cardpulse.sources.warehouse import Warehouse

YEAR_DAYS = 365
QUARTER_DAYS = 91

# Customer features, all computed over the year ending on the forecast date.
FEATURE_EXPRESSIONS = {
    "has_spent": "double(purchases > 0)",
    "log_purchases": "ln(greatest(purchases, 1))",
    "log_recent_purchases": "log1p(recent_purchases)",
    "log_usual_amount": "log_amounts / greatest(purchases, 1)",
    "log_idle_days": "log1p(idle_days)",
}

# Cap the label at this quantile so that outliers, such as pooled accounts or mistyped amounts, cannot dominate the fit.
_CEILING_QUANTILE = 0.99
_RIDGE_PENALTY = 1e-4

# Fallback when there is no earlier year to train on: purchase count times typical amount, or about 0 for non-buyers.
_BASELINE_COEFFICIENTS = {
    "intercept": -30.0,
    "has_spent": 30.0,
    "log_purchases": 1.0,
    "log_usual_amount": 1.0,
}


@discards_scratch
def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each consenting customer's next-year spend forecast plus the uplift from their recommended product.

    ``backtest_spend`` is the forecast as of one year earlier; ``prior_spend`` and ``actual_spend`` cover the years
    before and after that date. Both models are stored under ``models/``, and the backtest metrics under ``reports/``.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds = get_cleaned_feeds(warehouse, data_dir, as_of)
    year = timedelta(YEAR_DAYS)
    history = materialize(
        build_spend_history(feeds, [as_of - 2 * year, as_of - year, as_of])
    )

    def train_and_forecast(score_date: date, model_name: str) -> DataFrame:
        train_df = history.filter(
            (F.col("score_date") == score_date - year) & F.col("had_joined")
        )
        return predict_spend(
            history.filter(F.col("score_date") == score_date),
            warehouse.publish(f"models/{model_name}", fit(train_df)),
        )

    backtest = train_and_forecast(as_of - year, "spend_backtest").selectExpr(
        "customer_id",
        "spend AS prior_spend",
        "next_spend AS actual_spend",
        "predicted_spend AS backtest_spend",
    )
    warehouse.report("models/spend_forecast", held_out=evaluate_backtest(backtest))

    scoring = Scoring(feeds, [as_of], Part.RFM | Part.EVENTS, rules)
    lifetime_values = (
        scoring.rfm.select("customer_id", "segment")
        .join(
            scoring.recommendations.select("customer_id", "top_event"),
            "customer_id",
            "full",
        )
        .join(backtest, "customer_id", "right")
        .join(
            train_and_forecast(as_of, "spend_forecast").select(
                "customer_id", "predicted_spend"
            ),
            "customer_id",
        )
        .withColumn(
            "product_gain",
            translate(
                "top_event",
                estimate_incremental_spend(feeds.table("offer_conversions"), rules),
                0.0,
            ),
        )
        .withColumn("lifetime_value", F.col("predicted_spend") + F.col("product_gain"))
    )
    return warehouse.publish("customer_lifetime_value", lifetime_values)


def build_spend_history(inputs: Inputs, score_dates: Sequence[date]) -> DataFrame:
    """Aggregate the trailing year's purchases and the following year's ``next_spend`` per consenting customer and date."""
    columns = ["customer_id", "txn_date", "amount"]
    legacy_purchases = filter_eligible(inputs.table("transaction_history"))
    purchases = (
        inputs.purchases()
        .union()
        .select(columns)
        .union(legacy_purchases.select(columns))
    )
    with_days_ago = with_score_dates(
        purchases.filter("amount > 0"), score_dates
    ).withColumn("days_ago", F.datediff("score_date", "txn_date"))
    lookback_filter = "FILTER (WHERE days_ago >= 0)"
    yearly_stats = (
        with_days_ago.filter(F.col("days_ago").between(-YEAR_DAYS, YEAR_DAYS - 1))
        .groupBy(*GRAIN)
        .agg(
            money_sum("days_ago >= 0").alias("spend"),
            money_sum("days_ago < 0").alias("next_spend"),
            F.expr(f"count(*) {lookback_filter} AS purchases"),
            F.expr(
                f"count_if(days_ago BETWEEN 0 AND {QUARTER_DAYS - 1}) AS recent_purchases"
            ),
            F.expr(f"sum(ln(amount)) {lookback_filter} AS log_amounts"),
            F.expr(f"max(ln(amount)) {lookback_filter} AS log_largest"),
            F.expr(f"min(days_ago) {lookback_filter} AS idle_days"),
        )
    )
    customer_dates = with_score_dates(
        get_consenting_customers(inputs.customers).select("customer_id", "join_date"),
        score_dates,
    )
    history = (
        customer_dates.join(yearly_stats, GRAIN, "left")
        .fillna({"idle_days": YEAR_DAYS})
        .fillna(0)
    )
    return history.withColumn(
        "had_joined", F.expr("purchases > 0 OR coalesce(join_date <= score_date, true)")
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model and return each input's coefficient (``log_effect``), per-unit multiplier (``factor``) and the ceiling."""
    n_buyers, ceiling = train_df.selectExpr(
        "count_if(purchases > 0)",
        f"approx_percentile(double(nullif(next_spend, 0)), {_CEILING_QUANTILE})",
    ).first()
    if n_buyers and ceiling:
        feature_exprs = [
            f"{sql} AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()
        ]
        features = train_df.selectExpr(
            *feature_exprs, f"least(next_spend / {ceiling}D, 1) AS label"
        )
        vectors = VectorAssembler(
            inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
        ).transform(features)
        model = GeneralizedLinearRegression(
            family="poisson", regParam=_RIDGE_PENALTY
        ).fit(vectors)
        coefficients = {
            "intercept": model.intercept + math.log(ceiling),
            **dict(zip(FEATURE_EXPRESSIONS, model.coefficients)),
        }
    else:
        coefficients, ceiling = _BASELINE_COEFFICIENTS, math.inf
    # Round away floating-point noise from the summation order so that a rerun stores the same model.
    rows = [
        (name, round(coef, 8), math.exp(round(coef, 8)), ceiling)
        for name, coef in coefficients.items()
    ]
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        "input string, log_effect double, factor double, ceiling double",
    )


def predict_spend(history: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_spend``: the prediction capped at the ceiling, plus any robust past spend above the ceiling.

    To limit the impact of typos, robust spend drops the largest purchase and values the rest at their geometric mean.
    """
    coefficients = sorted(model.collect())
    ceiling = F.lit(coefficients[0].ceiling)
    prediction = F.exp(
        total(
            F.expr(FEATURE_EXPRESSIONS.get(row.input, "1")) * row.log_effect
            for row in coefficients
        )
    )
    robust_spend = F.expr(
        "(purchases - 1) * exp((log_amounts - log_largest) / greatest(purchases - 1, 1))"
    )
    return history.withColumn(
        "predicted_spend",
        F.least(prediction, ceiling) + F.greatest(robust_spend - ceiling, F.lit(0)),
    )


def evaluate_backtest(backtest: DataFrame) -> dict:
    """Compute metrics for the backtest and a naive prior-year baseline, over customers with prior spend.

    Each total is trimmed independently, excluding values above its 99th percentile.
    """
    prediction_cols = ["backtest_spend", "prior_spend"]
    buyers = backtest.filter("prior_spend > 0").selectExpr(
        *[f"double({name}) AS {name}" for name in ("actual_spend", *prediction_cols)],
        *[
            f"double(abs({name} - actual_spend)) AS {name}_error"
            for name in prediction_cols
        ],
    )
    n_buyers, *cutoffs = buyers.agg(
        F.count("*"), *[F.approx_percentile(name, 0.99) for name in buyers.columns]
    ).first()
    if n_buyers < 2:
        return {"customers": n_buyers}
    trimmed_sums = [
        F.sum(F.when(F.col(name) <= cutoff, F.col(name))).alias(name)
        for name, cutoff in zip(buyers.columns, cutoffs)
    ]
    totals = buyers.agg(*trimmed_sums).first()
    vectors = VectorAssembler(
        inputCols=["actual_spend", *prediction_cols], outputCol="spends"
    ).transform(buyers)
    _, *correlations = (
        Correlation.corr(vectors, "spends", "spearman").first()[0].toArray()[0]
    )
    metrics = {
        name: {
            "rank_correlation": None if math.isnan(correlation) else correlation,
            "total": totals[name],
            "absolute_error": totals[f"{name}_error"],
        }
        for name, correlation in zip(prediction_cols, correlations, strict=True)
    }
    return {"customers": n_buyers, "actual_total": totals["actual_spend"], **metrics}


def estimate_incremental_spend(offers: DataFrame, rules: Rules) -> dict[str, float]:
    """Estimate an offer's incremental yearly spend per life event, as lift over control times the event's increment."""
    rates = campaigns.compute_ab_significance(
        offers.filter(F.col("top_event").isin(rules.event_names))
    ).collect()
    lifts = {row.top_event: row.treatment_rate - row.control_rate for row in rates}
    return {
        event.name: lifts.get(event.name, 0.0) * event.yearly_increment
        for event in rules.events
    }
