"""Jointly tune weights, saturation amounts, thresholds and arbitration order with a genetic algorithm.

Each rule set is replayed over past randomised trials. An offer is a *contact* if its event would have won arbitration
on its score date. Fitness is the *gain*: converted contacts minus a cost per contact, without which flagging every
customer would always be optimal. Random event assignment allows unbiased evaluation of rules that were never deployed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import translate
from cardpulse.learning.offers import (
    ALL_DAYS,
    get_campaign_offers,
    get_randomized_offers,
    with_signals,
)
from cardpulse.operators.arbitration import latest_signal_column
from cardpulse.operators.features import signal_columns
from cardpulse.operators.life_events import MAX_SCORE
from cardpulse.plans.inputs import get_cleaned_feeds
from cardpulse.plans.scoring import Part
from cardpulse.rules import DEFAULT_RULES, LifeEvent, Rules
from cardpulse.sources.scratch import (
    discards_scratch,
    materialize,
    create_small_dataframe,
)
from cardpulse.sources.warehouse import Warehouse, load_rules

_ELITE_FRACTION = 0.2


class ReplayOutcome(NamedTuple):
    contacts: int = 0
    conversions: int = 0

    def gain(self, contact_cost: float) -> float:
        return self.conversions - contact_cost * self.contacts


@discards_scratch
def rule_recalibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    generations: int = 20,
    population: int = 80,
    contact_cost: float = 0.25,
    holdout_from: date = date(2026, 2, 1),
    seed: int = 42,
) -> DataFrame:
    """Evolve the event rules on earlier test mailings, store them as ``rules/evolved.json`` and list them by signal.

    ``contact_cost`` is the conversion rate at which an offer breaks even. Every row shows the gain under the current
    and the stored rules on the training trials, and on two sets that take no part in the search: the trials from
    ``holdout_from`` on, and the real campaigns. Without training trials the rules stay as they are.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds = get_cleaned_feeds(warehouse, data_dir, ALL_DAYS)
    trials = get_randomized_offers(feeds).selectExpr(
        "*", f"if(score_date < DATE '{holdout_from}', 'train', 'test') AS sample"
    )
    offers = trials.union(
        get_campaign_offers(feeds).withColumn("sample", F.lit("campaign"))
    )
    cases = materialize(
        build_replay_cases(
            with_signals(offers, feeds, rules, Part.EVENTS), rules, "sample"
        )
    )
    splits = {
        name: cases.where(F.col("sample") == name).drop("sample")
        for name in ("train", "test", "campaign")
    }

    tuned_rules, gain_history = evolve_rules(
        splits["train"], rules, generations, population, contact_cost, seed
    )
    warehouse.save_rules("evolved", tuned_rules)
    rule_sets = {
        "current": rules,
        "tuned": load_rules(spark, warehouse.path("rules/evolved.json")),
    }
    gains = {
        f"{variant}_{name}_gain": float(outcome.gain(contact_cost))
        for name, split_df in splits.items()
        for variant, outcome in zip(
            rule_sets,
            evaluate_candidates(split_df, list(rule_sets.values())),
            strict=True,
        )
    }
    split_sizes = dict(cases.groupBy("sample").sum("offers").collect())
    trial_counts = {
        f"{name}_trials": split_sizes.get(name, 0) for name in ("train", "test")
    }
    warehouse.report(
        "rule_recalibration",
        training_gain_by_generation=gain_history,
        **trial_counts,
        **gains,
    )

    rows = [
        (*params, *trial_counts.values(), *gains.values())
        for params in _iter_rule_parameters(rule_sets["tuned"])
    ]
    schema_fields = [
        "life_event string, signal string, weight double, saturation double, threshold double, priority_rank int",
        *[f"{name} bigint" for name in trial_counts],
        *[f"{name} double" for name in gains],
    ]
    return create_small_dataframe(spark, rows, ", ".join(schema_fields))


def build_replay_cases(offers: DataFrame, rules: Rules, *group_cols: str) -> DataFrame:
    """Encode events and signals numerically, then count offers and conversions per distinct case and ``group_cols``."""
    feature_cols = [
        translate(
            "life_event", {name: index for index, name in enumerate(rules.event_names)}
        ).alias("offered"),
        *[F.expr(f"double({name}) AS {name}") for name in signal_columns(rules)],
        *[
            F.expr(
                f"coalesce(double(unix_date({latest_signal_column(event)})), -1E9) AS latest_{index}"
            )
            for index, event in enumerate(rules.events)
        ],
    ]
    return offers.groupBy(*group_cols, *feature_cols).agg(
        F.count("*").alias("offers"), F.sum("converted").alias("taken")
    )


def evaluate_candidates(
    cases: DataFrame, candidates: Sequence[Rules]
) -> list[ReplayOutcome]:
    """Evaluate all candidate rule sets in a single pass over the cases.

    Scoring and arbitration run in NumPy, because planning a query per candidate would take far longer
    than running it. Rules are serialised as plain data, so executors do not need this package installed.
    """
    rule_sets = [
        ([asdict(event) for event in rules.events], rules.close_gap)
        for rules in candidates
    ]

    def score_signal(
        columns: dict, feature: str, weight: float, kind: str, limit: float
    ) -> np.ndarray:
        value = columns[feature]
        if kind == "saturating":
            return weight * np.minimum(value / limit, 1)
        if kind == "stepped":
            return weight * np.select([value >= limit, value >= limit - 1], [1, 0.5])
        return weight * (value > limit)

    def select_top_events(
        columns: dict, events: list[dict], close_gap: float
    ) -> np.ndarray:
        """Return the index of each case's top event, or -1 if no event qualifies."""
        signal_scores = [
            [score_signal(columns, **signal) for signal in event["signals"]]
            for event in events
        ]
        scores = np.minimum([sum(terms) for terms in signal_scores], MAX_SCORE)
        is_qualified = scores >= [[event["threshold"]] for event in events]
        is_close = is_qualified & (
            np.where(is_qualified, scores, 0).max(axis=0) - scores <= close_gap
        )
        latest_dates = np.where(
            is_close,
            [columns[f"latest_{index}"] for index in range(len(events))],
            -np.inf,
        )
        top_by_priority = np.where(
            is_close, [[event["priority"]] for event in events], np.inf
        ).argmin(axis=0)
        top_indices = np.where(
            (latest_dates == latest_dates.max(axis=0)).sum(axis=0) == 1,
            latest_dates.argmax(axis=0),
            top_by_priority,
        )
        return np.where(is_qualified.any(axis=0), top_indices, -1)

    def evaluate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(rule_sets), 2), dtype=np.int64)
        for batch in batches:
            columns = {name: values.to_numpy() for name, values in batch.items()}
            for total, rule_set in zip(totals, rule_sets, strict=True):
                is_contact = select_top_events(columns, *rule_set) == columns["offered"]
                total += columns["offers"] @ is_contact, columns["taken"] @ is_contact
        yield pd.DataFrame(
            {
                "candidate": range(len(totals)),
                "contacts": totals[:, 0],
                "conversions": totals[:, 1],
            }
        )

    partition_counts = cases.mapInPandas(
        evaluate_partition, "candidate bigint, contacts bigint, conversions bigint"
    )
    outcomes = {
        index: ReplayOutcome(*sums)
        for index, *sums in partition_counts.groupBy("candidate")
        .sum(*ReplayOutcome._fields)
        .collect()
    }
    return [outcomes.get(index, ReplayOutcome()) for index in range(len(candidates))]


def evolve_rules(
    cases: DataFrame,
    initial_rules: Rules,
    generations: int,
    population: int,
    contact_cost: float,
    seed: int,
) -> tuple[Rules, list[float]]:
    """Return the best rules found and the best gain per generation. Elitism ensures that the gain never decreases."""
    rng = np.random.default_rng(seed)
    elites = [
        (
            evaluate_candidates(cases, [initial_rules])[0].gain(contact_cost),
            initial_rules,
        )
    ]
    gain_history = [elites[0][0]]
    for generation in range(generations):
        mutation_scale = 0.3 * (1 - generation / generations) + 0.05
        offspring = [
            _crossover_and_mutate([rules for _, rules in elites], mutation_scale, rng)
            for _ in range(population)
        ]
        gains = [
            outcome.gain(contact_cost)
            for outcome in evaluate_candidates(cases, offspring)
        ]
        ranked = sorted(
            [*elites, *zip(gains, offspring, strict=True)], key=lambda entry: -entry[0]
        )
        elites = ranked[: max(int(population * _ELITE_FRACTION), 1)]
        gain_history.append(elites[0][0])
    return elites[0][1], gain_history


def _crossover_and_mutate(
    parents: Sequence[Rules], mutation_scale: float, rng: np.random.Generator
) -> Rules:
    """Apply uniform crossover to two parents' events, mutate a random subset and perturb the arbitration order."""
    parent_a, parent_b = (
        parents[index] for index in rng.integers(len(parents), size=2)
    )
    events = [
        pair[rng.integers(2)]
        for pair in zip(parent_a.events, parent_b.events, strict=True)
    ]
    events = [
        _mutate(event, mutation_scale, rng) if rng.random() < 0.4 else event
        for event in events
    ]
    ranks = np.argsort(
        np.argsort(
            [event.priority + rng.normal(0, 3 * mutation_scale) for event in events]
        )
    )
    ranked_events = [
        replace(event, priority=int(rank) + 1)
        for event, rank in zip(events, ranks, strict=True)
    ]
    return replace(parent_a, events=tuple(ranked_events))


def _mutate(
    event: LifeEvent, mutation_scale: float, rng: np.random.Generator
) -> LifeEvent:
    """Randomly scale weights and saturation amounts and shift the threshold. Weights remain integers summing to 100."""
    cumulative_weights = np.cumsum(
        [
            max(signal.weight, 1) * rng.lognormal(0, mutation_scale)
            for signal in event.signals
        ]
    )
    weights = np.diff(
        np.rint(cumulative_weights / cumulative_weights[-1] * MAX_SCORE), prepend=0
    )
    signals = [
        replace(signal, weight=int(weight))
        for signal, weight in zip(event.signals, weights, strict=True)
    ]
    signals = [
        (
            replace(
                s, limit=max(round(s.limit * rng.lognormal(0, mutation_scale), -2), 100)
            )
            if s.kind == "saturating"
            else s
        )
        for s in signals
    ]
    threshold = int(
        np.clip(
            round(event.threshold + rng.normal(0, 40 * mutation_scale)), 1, MAX_SCORE
        )
    )
    return replace(event, signals=tuple(signals), threshold=threshold)


def _iter_rule_parameters(rules: Rules) -> Iterator[tuple]:
    """Yield (event, signal, weight, saturation amount or None, event threshold, priority rank) for each signal."""
    ranked_events = sorted(rules.events, key=lambda event: event.priority)
    for event in rules.events:
        for signal in event.signals:
            saturation = signal.limit if signal.kind == "saturating" else None
            yield event.name, signal.feature, signal.weight, saturation, event.threshold, ranked_events.index(
                event
            ) + 1
