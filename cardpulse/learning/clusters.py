"""K-means clustering initialised from the rule-based RFM segments, to show where the rules fit poorly."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF
from cardpulse.sources.scratch import (
    discards_scratch,
    materialize,
    create_small_dataframe,
)
from cardpulse.sources.warehouse import Warehouse

FEATURE_EXPRESSIONS = {
    "recency": "ln(1 + recency_days)",
    "frequency": "ln(frequency)",
    "monetary": "ln(monetary)",
}

# Sum coordinates in fixed point (integer multiples of 2^-40) so that results do not depend on row order.
_FIXED_POINT_SCALE = 2**40

Centroids = Mapping[str, Sequence[float]]


@discards_scratch
def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    max_iterations: int = 20,
) -> DataFrame:
    """Publish the final centroids and each buyer's RFM segment and assigned cluster. Return the assignments."""
    warehouse = Warehouse(spark, output_dir)
    features = materialize(
        standardise_features(
            Scoring.for_warehouse(warehouse, data_dir, as_of, Part.RFM).rfm
        )
    )
    assignments, centroids, iterations = fit_kmeans(features, max_iterations)
    rows = [(name, *centroid, iterations) for name, centroid in centroids.items()]
    schema = f"cluster_name string, {', '.join(f'{feature} double' for feature in FEATURE_EXPRESSIONS)}, iterations int"
    warehouse.publish(
        "rfm_cluster_centres", create_small_dataframe(spark, rows, schema)
    )
    return warehouse.publish(
        "rfm_clusters", assignments.select("customer_id", "segment", "cluster_name")
    )


def standardise_features(rfm: DataFrame) -> DataFrame:
    """Return z-scores of each customer's three log-transformed RFM features. Constant features become 0."""
    log_features = rfm.selectExpr(
        "customer_id",
        "segment",
        *[f"{sql} AS {feature}" for feature, sql in FEATURE_EXPRESSIONS.items()],
    )
    stats = log_features.selectExpr(
        *[
            f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))"
            for c in FEATURE_EXPRESSIONS
        ]
    ).first()
    return log_features.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if has_variance else F.lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(
                FEATURE_EXPRESSIONS, stats, strict=True
            )
        }
    )


def fit_kmeans(
    features: DataFrame, max_iterations: int
) -> tuple[DataFrame, Centroids, int]:
    """Run k-means with the segment means as initial centroids, using one aggregation per iteration.

    Returns the input rows with their final ``cluster_name``, the centroids and the iteration count.
    """
    assignments = features.withColumn("cluster_name", F.col("segment"))
    iterations = 0
    centroids = _compute_centroids(assignments)
    while centroids and iterations < max_iterations:
        assignments = _assign_clusters(features, centroids)
        iterations = iterations + 1
        previous_centroids = centroids
        centroids = {**centroids, **_compute_centroids(assignments)}
        # No tolerance is needed: the sums are exact, so unchanged assignments give identical centroids.
        if centroids == previous_centroids:
            break
    return assignments, centroids, iterations


def _compute_centroids(assignments: DataFrame) -> Centroids:
    sum_exprs = [
        F.expr(
            f"sum(cast(bigint(rint({feature} * {_FIXED_POINT_SCALE})) AS decimal(28,0)))"
        )
        for feature in FEATURE_EXPRESSIONS
    ]
    totals = assignments.groupBy("cluster_name").agg(F.count("*"), *sum_exprs).collect()
    return {
        name: [int(total) / (size * _FIXED_POINT_SCALE) for total in sums]
        for name, size, *sums in totals
    }


def _assign_clusters(features: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each row to its nearest centroid, breaking ties alphabetically by cluster name."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({feature} - {value}D, 2)"
            for feature, value in zip(FEATURE_EXPRESSIONS, centroid, strict=True)
        )

    names = sorted(centroids)
    with_distances = features.selectExpr(
        "*",
        f"array({', '.join(squared_distance_sql(centroids[name]) for name in names)}) AS distances",
    )
    nearest_cluster = F.element_at(
        F.lit(names), F.expr("int(array_position(distances, array_min(distances)))")
    )
    return with_distances.withColumn("cluster_name", nearest_cluster).drop("distances")
