"""Cluster bootstrap confidence intervals for campaign uplift, accounting for repeated offers to a customer."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.campaigns import GROUPS, group_counts, with_uplift


def uplift_interval(
    offers: DataFrame, n_resamples: int = 1000, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute each life event's uplift with a customer-level Poisson bootstrap confidence interval.

    Customers with the same four counts are interchangeable, and the Poisson(1) weights of ``n`` of
    them sum to one Poisson(n) draw. Resampling therefore runs on the distinct count patterns, each
    with an RNG seeded from its own values, so the cost per customer is negligible.
    """
    count_columns = [
        f"{group}_{name}" for group in GROUPS for name in ("offers", "conversions")
    ]
    patterns = (
        offers.where("top_event IS NOT NULL")
        .groupBy("top_event", "customer_id")
        .agg(*group_counts())
        .groupBy("top_event", *count_columns)
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "stream",
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "top_event", *count_columns), 1
            ),
        )
    )

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield weighted totals per event and resample. Resample 0 is the observed data."""
        for batch in batches:
            for event, event_pdf in batch.groupby("top_event"):
                totals = np.zeros(
                    (n_resamples + 1, len(count_columns) + 1), dtype=np.int64
                )
                for rng_seed, n_customers, *pattern in event_pdf[
                    ["stream", "customers", *count_columns]
                ].to_numpy():
                    weights = np.append(
                        n_customers,
                        np.random.default_rng(rng_seed).poisson(
                            n_customers, n_resamples
                        ),
                    )
                    totals += np.outer(weights, np.append(pattern, 1))
                yield pd.DataFrame(
                    totals, columns=[*count_columns, "customers"]
                ).assign(top_event=event, resample=range(n_resamples + 1))

    sum_columns = [*count_columns, "customers"]
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in sum_columns),
            "top_event string",
            "resample bigint",
        ]
    )
    totals = patterns.mapInPandas(resample, schema).groupBy("top_event", "resample")
    tail_prob = (1 - confidence) / 2
    return (
        with_uplift(totals.agg(*[F.sum(name).alias(name) for name in sum_columns]))
        .groupBy("top_event")
        .agg(
            F.min_by("customers", "resample").alias("customer_count"),
            F.min_by("uplift", "resample").alias("uplift"),
            F.expr(
                f"percentile(uplift, {tail_prob}D) FILTER (WHERE resample > 0) AS uplift_low"
            ),
            F.expr(
                f"percentile(uplift, {1 - tail_prob}D) FILTER (WHERE resample > 0) AS uplift_high"
            ),
        )
    )
