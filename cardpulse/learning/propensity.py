"""Explainable propensity models for offer conversions and impression clicks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import translate
from cardpulse.learning import scorecard
from cardpulse.operators.consent import get_consenting_customers
from cardpulse.operators.life_events import with_event_scores
from cardpulse.operators.purchases import GRAIN
from cardpulse.operators.skew import skewed_lookup_join
from cardpulse.plans.inputs import Inputs, get_cleaned_feeds
from cardpulse.plans.scoring import (
    Part,
    build_customer_summary,
    build_engagement_summary,
)
from cardpulse.rules import DEFAULT_RULES, Rules
from cardpulse.sources.scratch import discards_scratch, materialize
from cardpulse.sources.warehouse import Warehouse

# Customer profile features. The self-reported life stage is deliberately excluded.
PROFILE_FEATURES = {
    "age_decades_over_40": "if(age BETWEEN 16 AND 110, (age - 40) / 10, NULL)",
    "income_band": "upper(income_band)",
    "card_type": "card_type",
}

OFFER_NUMERIC_FEATURES = {
    "event_score": "score / 100",
    "event_score_when_treated": "if(group_type = 'treatment', score / 100, 0)",
    "category_interest": "get(ewmas, category)",
    "log_category_events": "log1p(get(event_counts, category))",
    "channels_30d": "least(coalesce(distinct_channels_30d, 0), 3)",
    "has_bought": "int(frequency > 0)",
    "log_days_since_purchase": "log1p(recency_days)",
    "log_purchases": "log1p(frequency)",
}

# Smooth each customer's click rate with this many pseudo-views at the global rate.
_PRIOR_VIEWS = 10

# Maximum number of coefficients in the JSON report. The stored model contains all of them.
_MAX_REPORTED_EFFECTS = 50


@discards_scratch
def conversion_propensity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    holdout_from: date = date(2026, 2, 1),
) -> DataFrame:
    """Train a conversion model on offers before ``holdout_from`` and score offers from that date on."""
    warehouse = Warehouse(spark, output_dir)
    offers = build_offer_features(
        get_cleaned_feeds(warehouse, data_dir, as_of=date.max), rules
    )
    predictions = _train_and_predict(
        warehouse,
        "conversion_propensity",
        offers.withColumns(
            {
                "outcome": F.expr("int(converted = 1)"),
                "held_out": F.col("score_date") >= holdout_from,
            }
        ),
        numbers=[*OFFER_NUMERIC_FEATURES, "age_decades_over_40"],
        labels=["top_event", "group_type", "income_band", "card_type"],
    )
    result = predictions.select("conversion_id", *GRAIN, "converted", "probability")
    return warehouse.publish("conversion_predictions", result)


@discards_scratch
def offer_click_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = date(2026, 5, 1),
) -> DataFrame:
    """Train a click model on impressions before ``holdout_from`` and score impressions from that date on."""
    warehouse = Warehouse(spark, output_dir)
    predictions = _train_and_predict(
        warehouse,
        "offer_click",
        build_view_features(get_cleaned_feeds(warehouse, data_dir), holdout_from),
        numbers=["click_habit", "age_decades_over_40"],
        labels=[
            "channel",
            "placement_id",
            "offer_category",
            "day_part",
            "income_band",
            "card_type",
        ],
    )
    result = predictions.selectExpr(
        "view_id", "customer_id", "outcome AS was_clicked", "probability"
    )
    return warehouse.publish("click_predictions", result)


def _train_and_predict(
    warehouse: Warehouse,
    model_name: str,
    examples: DataFrame,
    numbers: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Train and publish ``models/<model_name>``, score the holdout set with the stored model and report its metrics."""
    examples = materialize(examples)
    model = scorecard.fit(examples.filter("NOT held_out"), "outcome", numbers, labels)
    predictions = scorecard.predict(
        examples.filter("held_out"), warehouse.publish(f"models/{model_name}", model)
    )
    top_coefficients = model.orderBy(F.abs("log_odds").desc(), "input", "level").limit(
        _MAX_REPORTED_EFFECTS
    )
    warehouse.report(
        f"models/{model_name}",
        held_out=scorecard.evaluate_predictions(predictions, "outcome"),
        strongest_effects=top_coefficients,
    )
    return predictions


def _build_profile_features(inputs: Inputs) -> DataFrame:
    feature_exprs = [f"{sql} AS {name}" for name, sql in PROFILE_FEATURES.items()]
    return get_consenting_customers(inputs.customers).selectExpr(
        "customer_id", *feature_exprs
    )


def build_offer_features(inputs: Inputs, rules: Rules) -> DataFrame:
    """Build point-in-time features for each offer to a consenting customer, as of the offer's score date."""
    offers = inputs.table("offer_conversions")
    spend_features = with_event_scores(
        build_customer_summary(inputs, offers, Part.SIGNALS | Part.RFM, rules), rules
    )
    customer_features = (
        offers.select(*GRAIN)
        .distinct()
        .join(spend_features, GRAIN, "left")
        .join(build_engagement_summary(inputs, offers, rules), GRAIN, "left")
        .join(_build_profile_features(inputs), "customer_id")
    )
    enriched_offers = skewed_lookup_join(
        offers, materialize(customer_features), GRAIN, "inner"
    )

    scores = {event.name: F.col(event.score_column) for event in rules.events}
    category_indices = {
        event.name: rules.offer_categories.index(event.offer_category)
        for event in rules.events
    }
    offer_features = enriched_offers.withColumns(
        {
            "score": translate("top_event", scores),
            "category": translate("top_event", category_indices),
        }
    )
    return offer_features.selectExpr(
        "conversion_id",
        *GRAIN,
        "converted",
        "top_event",
        "group_type",
        *PROFILE_FEATURES,
        *[f"{sql} AS {name}" for name, sql in OFFER_NUMERIC_FEATURES.items()],
    )


def build_view_features(inputs: Inputs, holdout_from: date) -> DataFrame:
    """Build features for each timestamped view by a consenting customer.

    ``click_habit`` is the customer's smoothed training click rate minus the global rate, multiplied
    by 10. Training rows use leave-one-out encoding to avoid target leakage.
    """
    timestamped_views = inputs.table("offer_views").filter("viewed_at IS NOT NULL")
    views = materialize(
        skewed_lookup_join(
            timestamped_views,
            _build_profile_features(inputs),
            ["customer_id"],
            "inner",
            like=inputs.raw("offer_views"),
        ).selectExpr(
            "view_id",
            "customer_id",
            "offer_category",
            "placement_id",
            "lower(channel) AS channel",
            *PROFILE_FEATURES,
            "elt(int(1 + hour(viewed_at) div 6), 'night', 'morning', 'afternoon', 'evening') AS day_part",
            "was_clicked AS outcome",
            f"date(viewed_at) >= DATE '{holdout_from}' AS held_out",
        )
    )
    train_df = views.filter("NOT held_out")
    (global_click_rate,) = train_df.selectExpr("coalesce(avg(outcome), 0D)").first()
    residual_sql = f"(outcome - {global_click_rate}D)"
    click_stats = train_df.groupBy("customer_id").agg(
        F.count("*").alias("seen"), F.expr(f"sum({residual_sql}) AS surplus")
    )
    click_habit_sql = f"10 * (surplus - if(held_out, 0, {residual_sql})) / (seen - if(held_out, 0, 1) + {_PRIOR_VIEWS})"
    return skewed_lookup_join(views, click_stats, ["customer_id"]).selectExpr(
        *views.columns, f"{click_habit_sql} AS click_habit"
    )
