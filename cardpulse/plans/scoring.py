"""Scoring pipeline that handles any number of score dates in a single pass over the transactions.

Transactions and engagement events are first aggregated into a summary with one row per customer and date.
Every engine is then a projection of that row::

    summary -+-> event scores -> arbitration -> opportunity score -+
             +-> RFM scores, using global quintile boundaries -----+-> priority index
             +-> spend velocity -----------------------------------+
"""

from collections.abc import Sequence
from datetime import date, timedelta
from enum import Flag, auto
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.dates import months_before
from cardpulse.operators import (
    arbitration,
    engagement,
    features,
    life_events,
    priority,
    purchases,
    rfm,
    velocity,
)
from cardpulse.operators.consent import filter_by_consent
from cardpulse.operators.purchases import GRAIN, with_score_dates
from cardpulse.operators.ranking import Cuts
from cardpulse.operators.skew import skewed_lookup_join
from cardpulse.plans.inputs import CleanedFeeds, Inputs, get_cleaned_feeds
from cardpulse.rules import DEFAULT_RULES, Rules
from cardpulse.sources.scratch import materialize
from cardpulse.sources.warehouse import Warehouse


class Part(Flag):
    """Column groups of the customer summary. Request only those needed to avoid computing unused columns."""

    SIGNALS = auto()
    SIGNAL_DATES = auto()
    ENGAGEMENT = auto()
    COHORTS = auto()
    RFM = auto()
    VELOCITY = auto()

    FEATURES = SIGNALS | COHORTS
    EVENTS = SIGNALS | SIGNAL_DATES
    SCORES = EVENTS | ENGAGEMENT
    PRIORITY = SCORES | RFM | VELOCITY
    ALL = PRIORITY | COHORTS


def build_customer_summary(
    inputs: Inputs, score_dates: Sequence[date] | DataFrame, parts: Part, rules: Rules
) -> DataFrame:
    """Summarise every buyer on ``score_dates``, or only its ``(customer_id, score_date)`` pairs if it is a DataFrame.

    Signal dates require a join to the merchants tagged with a life event. If there are too many to broadcast,
    they are joined separately to each customer's latest purchase per merchant.
    """
    customer_dates = (
        score_dates.select(*GRAIN).distinct()
        if isinstance(score_dates, DataFrame)
        else None
    )
    if customer_dates is None:
        start_date = (
            months_before(min(score_dates), rules.velocity.months)
            if parts == Part.VELOCITY
            else date.min
        )
        inputs = inputs.between(start_date, max(score_dates))
    event_codes = (
        arbitration.event_codes(inputs.categories, rules)
        if Part.SIGNAL_DATES in parts
        else None
    )
    if (
        needs_separate_join := event_codes is not None
        and not inputs.has_few_merchants_in(event_codes)
    ):
        parts &= ~Part.SIGNAL_DATES

    def enrich_transactions(transactions: DataFrame) -> DataFrame:
        if Part.SIGNALS in parts:
            city_start_date = (
                min(score_dates) - timedelta(features.lookback_days(rules))
                if customer_dates is None
                else date.min
            )
            transactions = features.encode(
                transactions, inputs.categories, rules, city_start_date
            )
        if Part.SIGNAL_DATES in parts:
            transactions = transactions.join(
                F.broadcast(inputs.merchants_in(event_codes)), "merchant_id", "left"
            )
        return transactions

    aggregate_builders = {
        Part.SIGNALS: lambda: features.build_aggregates(rules),
        Part.SIGNAL_DATES: lambda: arbitration.latest_signal_aggregates(rules),
        Part.COHORTS: features.cohort_aggregates,
        Part.RFM: rfm.aggregates,
        Part.VELOCITY: lambda: velocity.build_monthly_aggregates(rules),
    }
    aggregates = [
        aggregate
        for part, build in aggregate_builders.items()
        if part in parts
        for aggregate in build()
    ]
    lookback_filter = (
        velocity.in_window_sql(rules) if parts == Part.VELOCITY else "true"
    )

    eligible_purchases = inputs.purchases(enrich=enrich_transactions)
    dated_purchases = (
        eligible_purchases.transform(lambda df: with_score_dates(df, score_dates))
        if customer_dates is None
        else eligible_purchases.join(customer_dates, "inner")
    )
    summary = dated_purchases.transform(
        lambda df: purchases.summarise_purchases(
            df.filter(lookback_filter), *aggregates
        )
    ).union()
    summary = inputs.admit(summary)
    if needs_separate_join:
        latest_purchases = inputs.latest_purchases_in(
            event_codes, dated_purchases.transform(purchases.history), *GRAIN
        )
        summary = summary.join(
            latest_purchases.groupBy(*GRAIN).agg(
                *arbitration.latest_signal_aggregates(rules)
            ),
            GRAIN,
            "left",
        )
    if Part.SIGNALS in parts:
        summary = features.with_signals(summary, inputs.customers, rules)
    if Part.ENGAGEMENT in parts:
        summary = summary.join(
            build_engagement_summary(inputs, score_dates, rules), GRAIN, "left"
        )
    return summary


def build_engagement_summary(
    inputs: Inputs, score_dates: Sequence[date] | DataFrame, rules: Rules
) -> DataFrame:
    """Summarise clicks and email opens per customer. See :func:`build_customer_summary` for ``score_dates``."""
    clicks, opens = (
        inputs.raw(log_name).select("customer_id")
        for log_name in ("campaign_clicks", "email_opens")
    )
    events = inputs.events(rules)
    raw_event_keys = clicks.union(opens)
    if isinstance(score_dates, DataFrame):
        customer_dates = score_dates.select(*GRAIN).distinct()
        events = skewed_lookup_join(
            events, customer_dates, ["customer_id"], "inner", like=clicks
        )
        n_rows = raw_event_keys.count()
    else:
        events = with_score_dates(events, score_dates)
        n_rows = raw_event_keys.count() * len(set(score_dates))
    return engagement.summarise_engagement(
        events, rules, like=raw_event_keys, n_rows=n_rows
    )


class Scoring:
    """Point-in-time results of the scoring engines. Each score date excludes activity dated after it."""

    def __init__(
        self,
        inputs: Inputs,
        dates: Sequence[date],
        parts: Part = Part.ALL,
        rules: Rules = DEFAULT_RULES,
    ):
        self.inputs = inputs
        self.dates = dates
        self.parts = parts
        self.rules = rules
        self._rfm_cuts: dict[bool, Cuts] = {}

    @classmethod
    def of_feeds(
        cls,
        spark: SparkSession,
        folder: str,
        dates: date | Sequence[date],
        parts: Part,
        rules: Rules = DEFAULT_RULES,
    ) -> "Scoring":
        """Score the raw feeds in an input folder for one or more dates."""
        dates = [dates] if isinstance(dates, date) else dates
        return cls(CleanedFeeds(spark, folder, max(dates)), dates, parts, rules)

    @classmethod
    def for_warehouse(
        cls,
        warehouse: Warehouse,
        folder: str,
        as_of: date,
        parts: Part,
        rules: Rules = DEFAULT_RULES,
    ) -> "Scoring":
        """Score the raw feeds for storage in ``warehouse``, excluding its blocked customers."""
        return cls(get_cleaned_feeds(warehouse, folder, as_of), [as_of], parts, rules)

    @cached_property
    def summary(self) -> DataFrame:
        """The customer summary, materialized when needed for ranking, which scans it multiple times."""
        summary = build_customer_summary(
            self.inputs, self.dates, self.parts, self.rules
        )
        if self.parts & (Part.COHORTS | Part.RFM):
            summary = materialize(summary)
        return (
            features.with_spend_cohort(summary)
            if Part.COHORTS in self.parts
            else summary
        )

    @cached_property
    def signals(self) -> DataFrame:
        """The summary filtered to consenting customers. Only they get features, event scores or offers."""
        return self.summary.filter("consents")

    @cached_property
    def features(self) -> DataFrame:
        return features.customer_features(self.signals, self.rules)

    @cached_property
    def event_scores(self) -> DataFrame:
        return life_events.with_event_scores(self.signals, self.rules)

    @cached_property
    def recommendations(self) -> DataFrame:
        return arbitration.arbitrate(self.event_scores, self.rules)

    @cached_property
    def scores(self) -> DataFrame:
        return engagement.customer_scores(self.recommendations, self.rules)

    def scores_from(self, feature_table: DataFrame) -> DataFrame:
        """Build the score table from the customers and signals in a stored feature table."""
        signals = feature_table.withColumnRenamed("feature_date", "score_date")
        non_feature_df = self.summary.drop(
            *[name for name in signals.columns if name not in GRAIN]
        )
        scored_df = life_events.with_event_scores(
            signals.join(non_feature_df, GRAIN, "left"), self.rules
        )
        return engagement.customer_scores(
            arbitration.arbitrate(scored_df, self.rules), self.rules
        )

    @cached_property
    def buyers(self) -> DataFrame:
        return rfm.buyers(self.summary)

    def rfm_cuts(self, consent_first: bool = False) -> Cuts:
        """Return the quintile boundaries over all buyers, or only consenting buyers if ``consent_first`` is set."""
        if consent_first not in self._rfm_cuts:
            self._rfm_cuts[consent_first] = rfm.compute_quintile_cuts(
                self._ranked_buyers(consent_first)
            )
        return self._rfm_cuts[consent_first]

    def _ranked_buyers(self, consent_first: bool) -> DataFrame:
        return (
            filter_by_consent(self.buyers, self.inputs.customers)
            if consent_first
            else self.buyers
        )

    @cached_property
    def rfm(self) -> DataFrame:
        consent_first = self.rules.priority.consent_first
        return rfm.customer_rfm(
            self._ranked_buyers(consent_first), self.rfm_cuts(consent_first)
        )

    @cached_property
    def velocity(self) -> DataFrame:
        return velocity.customer_velocity(self.summary, self.rules)

    @cached_property
    def engines(self) -> DataFrame:
        """One row per consenting customer and date, with their profile and the output of all three engines."""
        results = engagement.with_opportunity_score(self.recommendations, self.rules)
        results = rfm.with_rfm(
            results, self.rfm_cuts(self.rules.priority.consent_first)
        )
        results = velocity.with_velocity(results, self.rules)
        return priority.join_engine_results(self.inputs.customers, self.dates, results)

    @cached_property
    def priority(self) -> DataFrame:
        return priority.customer_priority(self.engines, self.rules)
