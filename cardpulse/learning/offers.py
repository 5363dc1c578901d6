"""Past offers as training examples, each described only by what was known on its own score date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import translate
from cardpulse.operators.life_events import strength, with_event_scores
from cardpulse.operators.purchases import GRAIN
from cardpulse.operators.skew import skewed_lookup_join
from cardpulse.plans.inputs import Inputs
from cardpulse.plans.scoring import Part, build_customer_summary
from cardpulse.rules import Rules

# Each offer has a score date of its own, so the feeds are read without one.
ALL_DAYS = date.max


def get_campaign_offers(inputs: Inputs) -> DataFrame:
    """The treatment offers of past campaigns, each with its ``life_event`` and a 0/1 ``converted``."""
    treated = inputs.table("offer_conversions").filter("group_type = 'treatment'")
    return treated.selectExpr(
        *GRAIN, "top_event AS life_event", "int(converted = 1) AS converted"
    )


def get_randomized_offers(inputs: Inputs) -> DataFrame:
    """The offers of the test mailings, whose event was chosen at random, laid out like :func:`campaign_offers`."""
    trials = inputs.table("offer_trials")
    return trials.selectExpr(
        *GRAIN, "offered_event AS life_event", "int(converted = 1) AS converted"
    )


def with_signals(
    offers: DataFrame, inputs: Inputs, rules: Rules, parts: Part
) -> DataFrame:
    """The offers for a known life event whose customer could be scored when they were made, with their signals."""
    known = offers.filter(F.col("life_event").isin(rules.event_names))
    # Otherwise all offers could be broadcast into the tasks that summarise the purchases, which hold the most.
    summary = (
        build_customer_summary(inputs, known, parts, rules)
        .filter("consents")
        .hint("merge")
    )
    return skewed_lookup_join(known, summary, GRAIN, "inner")


def scored_offers(
    inputs: Inputs, rules: Rules, parts: Part = Part.SIGNALS
) -> DataFrame:
    """The campaign offers :func:`with_signals`, their event's ``score`` and the ``strengths`` of its signals."""
    scores = {event.name: F.col(event.score_column) for event in rules.events}
    strengths = {
        event.name: F.expr(f"array({', '.join(map(strength, event.signals))})")
        for event in rules.events
    }
    return with_event_scores(
        with_signals(get_campaign_offers(inputs), inputs, rules, parts), rules
    ).withColumns(
        {
            "score": translate("life_event", scores),
            "strengths": translate("life_event", strengths),
        }
    )
