"""Calibration of event scores to conversion probabilities."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.numbers import safe_rate
from cardpulse.learning.offers import ALL_DAYS, scored_offers
from cardpulse.operators.life_events import MAX_SCORE
from cardpulse.plans.inputs import CleanedFeeds, get_cleaned_feeds
from cardpulse.rules import DEFAULT_RULES, Rules
from cardpulse.sources.scratch import discards_scratch, create_small_dataframe
from cardpulse.sources.warehouse import Warehouse


def threshold_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, step: int = 5
) -> DataFrame:
    """Compute precision and recall of each event's score at every candidate threshold, using past campaigns."""
    return sweep_thresholds(
        scored_offers(CleanedFeeds(spark, data_dir, ALL_DAYS), rules), rules, step
    )


@discards_scratch
def score_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit and store a non-decreasing mapping from event score to conversion probability."""
    warehouse = Warehouse(spark, output_dir)
    offers_df = scored_offers(get_cleaned_feeds(warehouse, data_dir, ALL_DAYS), rules)
    return warehouse.publish("score_calibration", calibrate(offers_df))


def _count_outcomes_by_score(offers_df: DataFrame, step: int) -> DataFrame:
    score_bin = F.expr(f"int(floor(score) div {step} * {step}) AS score_point")
    aggregations = [
        F.count("*").alias("offers"),
        F.sum("converted").alias("conversions"),
    ]
    return offers_df.groupBy("life_event", score_bin).agg(*aggregations)


def sweep_thresholds(offers_df: DataFrame, rules: Rules, step: int) -> DataFrame:
    """Bin offers by score, then compute precision and recall from cumulative counts in descending score order."""
    grid = [
        (event, threshold, 0, 0)
        for event in rules.event_names
        for threshold in range(0, MAX_SCORE + 1, step)
    ]
    schema = "life_event string, score_point int, offers bigint, conversions bigint"
    bins_df = _count_outcomes_by_score(offers_df, step).unionByName(
        create_small_dataframe(offers_df.sparkSession, grid, schema)
    )
    event_window = Window.partitionBy("life_event")
    cumulative_window = event_window.orderBy(F.desc("score_point"))
    cumulative_df = bins_df.select(
        "life_event",
        F.col("score_point").alias("threshold"),
        F.sum("offers").over(cumulative_window).alias("flagged"),
        F.sum("conversions").over(cumulative_window).alias("hits"),
        F.sum("conversions").over(event_window).alias("converted"),
    ).distinct()
    rates = {
        "precision_rate": safe_rate("hits", "flagged"),
        "recall_rate": safe_rate("hits", "converted"),
    }
    return cumulative_df.withColumns(rates).drop("converted")


def calibrate(offers_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression per event, over at most 101 integer score points."""
    points = sorted(_count_outcomes_by_score(offers_df, 1).collect())
    rows = []
    for _, event_points in groupby(points, key=lambda point: point.life_event):
        counts = list(event_points)
        rates = fit_isotonic_rates(
            [(point.offers, point.conversions) for point in counts]
        )
        rows += [
            (*point, probability)
            for point, probability in zip(counts, rates, strict=True)
        ]
    schema = "life_event string, score_point int, offers bigint, conversions bigint, probability double"
    return create_small_dataframe(offers_df.sparkSession, rows, schema)


def fit_isotonic_rates(counts: Sequence[tuple[int, int]]) -> list[float]:
    """Fit non-decreasing rates to ``(trials, successes)`` pairs with the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[int, int, int]] = []
    for trials, successes in counts:
        width = 1
        while pools and pools[-1][1] * trials > successes * pools[-1][0]:
            prev_trials, prev_successes, prev_width = pools.pop()
            trials, successes, width = (
                trials + prev_trials,
                successes + prev_successes,
                width + prev_width,
            )
        pools.append((trials, successes, width))
    return [
        successes / trials for trials, successes, width in pools for _ in range(width)
    ]
