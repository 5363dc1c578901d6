"""Refit the signal weights of each life event to past conversions."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.learning.offers import ALL_DAYS, scored_offers
from cardpulse.operators.life_events import MAX_SCORE
from cardpulse.plans.inputs import get_cleaned_feeds
from cardpulse.rules import DEFAULT_RULES, LifeEvent, Rules
from cardpulse.sources.scratch import discards_scratch, create_small_dataframe
from cardpulse.sources.warehouse import Warehouse

# Floating-point tolerance: a weighted sum within this distance of a threshold counts as meeting it.
_TOLERANCE = 1e-9


@discards_scratch
def signal_weight_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    step: int = 5,
) -> DataFrame:
    """Run a grid search over signal weights and save those with the best F1 as ``rules/grid_search.json``."""
    warehouse = Warehouse(spark, output_dir)
    results = search_grid(
        scored_offers(get_cleaned_feeds(warehouse, data_dir, ALL_DAYS), rules),
        rules,
        step,
    )
    best_weights = {name: weights for name, (weights, _, _) in results.items()}
    warehouse.save_rules("grid_search", rules.with_weights(best_weights))
    rows = [
        (
            event.name,
            signal.feature,
            round(signal.weight),
            round(weight),
            *results[event.name][1:],
        )
        for event in rules.events
        for signal, weight in zip(event.signals, best_weights[event.name], strict=True)
    ]
    schema = "life_event string, signal string, current_weight int, best_weight int, current_f1 double, best_f1 double"
    return create_small_dataframe(spark, rows, schema)


@discards_scratch
def signal_weight_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit free weights so that each score tracks the chance of conversion, and store them as ``rules/tuned.json``."""
    warehouse = Warehouse(spark, output_dir)
    moments = second_moments(
        scored_offers(get_cleaned_feeds(warehouse, data_dir, ALL_DAYS), rules), rules
    )
    rows, tuned_weights = [], {}
    for event in rules.events:
        current_weights = _get_signal_weights(event)
        n_offers, matrix = moments.get(event.name, (0, None))
        tuned_weights[event.name] = (
            least_squares_weights(matrix, current_weights).tolist()
            if n_offers
            else current_weights.tolist()
        )
        losses = [
            squared_loss(matrix, weights) if n_offers else None
            for weights in (current_weights, tuned_weights[event.name])
        ]
        for signal, weight in zip(
            event.signals, tuned_weights[event.name], strict=True
        ):
            rows.append(
                (
                    event.name,
                    signal.feature,
                    n_offers,
                    round(signal.weight),
                    weight,
                    *losses,
                )
            )
    warehouse.save_rules("tuned", rules.with_weights(tuned_weights))
    schema = (
        "life_event string, signal string, offers bigint, current_weight int,"
        " tuned_weight double, current_loss double, tuned_loss double"
    )
    return create_small_dataframe(spark, rows, schema)


def _get_signal_weights(event: LifeEvent) -> np.ndarray:
    return np.array([signal.weight for signal in event.signals], dtype=float)


def build_weight_grid(n_signals: int, step: int) -> np.ndarray:
    """Return every split of ``MAX_SCORE`` into ``n_signals`` positive weights, in increments of ``step``."""
    return np.diff(
        [
            (0, *cuts, MAX_SCORE)
            for cuts in combinations(range(step, MAX_SCORE, step), n_signals - 1)
        ]
    )


def search_grid(
    offers: DataFrame, rules: Rules, step: int
) -> dict[str, tuple[list[float], float, float]]:
    """Return the best weights, current F1 and best F1 for each event.

    Offers are pre-aggregated by signal strengths, and tasks score all of an event's candidates with one matrix
    product per chunk. Ties are broken by L1 distance from the current weights, then by lexicographic order.
    """
    grids = {
        event.name: np.vstack(
            [_get_signal_weights(event), build_weight_grid(len(event.signals), step)]
        )
        for event in rules.events
    }
    thresholds = {event.name: event.threshold - _TOLERANCE for event in rules.events}

    def evaluate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {name: np.zeros((len(grid), 3)) for name, grid in grids.items()}
        for batch in batches:
            for (name, _), chunk in batch.groupby(
                ["life_event", np.arange(len(batch)) // 2000]
            ):
                counts = chunk[["offers", "conversions"]].to_numpy(float)
                totals[name][:, :2] += (
                    grids[name] @ np.stack(chunk.strengths).T >= thresholds[name]
                ) @ counts
                totals[name][:, 2] += counts[:, 1].sum()
        for name, total in totals.items():
            counts_pdf = pd.DataFrame(
                total.astype(np.int64), columns=["flagged", "hits", "conversions"]
            )
            yield counts_pdf.assign(life_event=name, candidate=counts_pdf.index)

    f1_terms = (
        offers.groupBy("life_event", "strengths")
        .agg(F.count("*").alias("offers"), F.sum("converted").alias("conversions"))
        .mapInPandas(
            evaluate_partition,
            "flagged bigint, hits bigint, conversions bigint, life_event string, candidate bigint",
        )
        .groupBy("life_event", "candidate")
        .agg(F.expr("sum(2 * hits)"), F.expr("sum(flagged + conversions)"))
        .collect()
    )
    f1 = {
        (name, candidate): Fraction(numerator, denominator)
        for name, candidate, numerator, denominator in f1_terms
        if denominator
    }

    results = {}
    for name, grid in grids.items():
        scores = [f1.get((name, candidate), 0) for candidate in range(len(grid))]
        l1_distances = np.abs(grid - grid[0]).sum(axis=1)
        _, _, best_weights = min(
            zip((-score for score in scores), l1_distances, grid.tolist(), strict=True)
        )
        results[name] = (best_weights, float(scores[0]), float(max(scores)))
    return results


def second_moments(
    offers: DataFrame, rules: Rules
) -> dict[str, tuple[int, np.ndarray]]:
    """Return each event's offer count and second-moment matrix of outcome and strengths, sufficient for any squared loss."""
    dimensions = {event.name: 1 + len(event.signals) for event in rules.events}
    terms = [
        "converted",
        *[f"get(strengths, {i})" for i in range(max(dimensions.values()) - 1)],
    ]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    means = [F.expr(f"avg({terms[i]} * {terms[j]})") for i, j in pairs]

    moments = {}
    for name, n_offers, *values in (
        offers.groupBy("life_event").agg(F.count("*"), *means).collect()
    ):
        matrix = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, values, strict=True):
            matrix[i, j] = matrix[j, i] = value or 0
        moments[name] = (n_offers, matrix[: dimensions[name], : dimensions[name]])
    return moments


def squared_loss(moments: np.ndarray, weights: np.ndarray) -> float:
    """Return the mean squared error between score / 100 and the outcome."""
    residual = np.append(-1, np.divide(weights, MAX_SCORE))
    return max(float(residual @ moments @ residual), 0.0)


def least_squares_weights(
    moments: np.ndarray, current_weights: np.ndarray
) -> np.ndarray:
    """Return the non-negative weights that sum to ``MAX_SCORE`` and minimise :func:`squared_loss`.

    The optimum solves a linear system on some subset of the signals. Events have few enough
    signals to search all subsets exhaustively, so the solution is exact.
    """
    candidates = [current_weights]
    for size in range(1, len(current_weights) + 1):
        for subset in map(list, combinations(range(len(current_weights)), size)):
            kkt_matrix = np.pad(
                moments[1:, 1:][np.ix_(subset, subset)], (0, 1), constant_values=1
            )
            kkt_matrix[-1, -1] = 0
            subset_weights = np.linalg.lstsq(
                kkt_matrix, np.append(moments[0, 1:][subset], 1), rcond=None
            )[0][:-1]
            if subset_weights.min() >= 0:
                candidates.append(np.zeros(len(current_weights)))
                candidates[-1][subset] = (
                    MAX_SCORE * subset_weights / subset_weights.sum()
                )
    return min(candidates, key=lambda weights: squared_loss(moments, weights))
