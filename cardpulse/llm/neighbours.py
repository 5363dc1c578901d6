"""Approximate nearest neighbour search using query-aware LSH with collision counting (QALSH, Huang et al. 2015).

The index is one sorted array per random projection. Each array is searched in a window centred on the query, and
widening the windows replaces rehashing with wider buckets (virtual rehashing). Exact distances are computed for
vectors that reach the collision threshold. The search ends when the k-th distance is within the current radius.

Vectors are hash-partitioned by id into shards of bounded size, so identical vectors do not cause skew. Each vector
is shuffled once and indexed once. Queries are streamed through every shard's index in batches, and Spark merges the
per-shard results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.batches import map_batches

#: Small tables are still split into up to ``_FEW_SHARDS`` shards, provided each gets ``_FEW_VECTORS`` vectors.
_FEW_SHARDS, _FEW_VECTORS = 16, 8_192

_SORT_COLUMNS = ["dimension", "shard", "is_query"]


@dataclass(frozen=True)
class LshConfig:
    """QALSH index and search parameters.

    Windows extend ``half_width`` times the radius to each side, and the radius grows by a factor of at least
    ``growth``. A vector within the radius is verified with a probability of at least ``recall``.
    """

    projections: int = 96
    half_width: float = 1.3
    growth: float = 1.1
    recall: float = 0.95
    seed: int = 0

    @cached_property
    def collision_threshold(self) -> int:
        prob = math.erf(self.half_width / math.sqrt(2))
        trials = self.projections
        cdf = accumulate(
            math.comb(trials, n) * prob**n * (1 - prob) ** (trials - n)
            for n in range(trials + 1)
        )
        return max(
            1, next(count for count, mass in enumerate(cdf) if mass > 1 - self.recall)
        )


class ProjectionIndex:
    """Index of sorted random projections for one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._hashing = hashing
        self._directions = np.random.default_rng(hashing.seed).standard_normal(
            (hashing.projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._members = order.ravel()
        self._positions = _to_search_keys(
            np.take_along_axis(projected, order, axis=1)
        ).ravel()

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and distances of the ``k`` nearest vectors found, and the number of candidates verified."""
        hashing = self._hashing
        centres = (self._directions @ query)[:, None]
        collisions = np.zeros(len(self._ids), np.int64)
        is_pending = self._ids != exclude_id
        neighbour_ids = self._ids[:0]
        distances = np.empty(0)
        n_verified = 0
        low = high = (
            np.searchsorted(self._positions, _to_search_keys(centres)).ravel().tolist()
        )
        radius = self._first_radius(centres, low)
        while is_pending.any():
            window_offsets = hashing.half_width * radius * np.array([-1, 1])
            new_low, new_high = np.searchsorted(
                self._positions, _to_search_keys(centres + window_offsets)
            ).T.tolist()
            new_hits = [
                self._members[start:stop]
                for start, stop in zip(new_low + high, low + new_high, strict=True)
            ]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(
                is_pending
                & (
                    (collisions >= hashing.collision_threshold)
                    | (not radius < math.inf)
                )
            )
            is_pending[candidates], n_verified = False, n_verified + len(candidates)
            # cumsum adds the squares sequentially, so distances do not depend on NumPy's summation order.
            squared_distances = np.cumsum(
                np.square(self._vectors[candidates] - query), axis=1
            )[:, -1]
            neighbour_ids = np.r_[neighbour_ids, self._ids[candidates]]
            distances = np.r_[distances, np.sqrt(squared_distances)]
            top_k = np.lexsort((neighbour_ids, distances))[:k]
            neighbour_ids = neighbour_ids[top_k]
            distances = distances[top_k]

            kth_distance = distances[-1] if len(neighbour_ids) == k else math.inf
            if kth_distance <= radius:
                break
            # Collision counts grow at most linearly with the radius, so this step does not overshoot.
            rank = max(len(collisions) - k - 1, 0)
            scale_factor = hashing.collision_threshold / max(
                np.partition(collisions, rank)[rank], 1
            )
            radius = min(radius * max(hashing.growth, scale_factor), kth_distance)
        return neighbour_ids, distances, n_verified

    def _first_radius(self, centres: np.ndarray, at: list[int]) -> float:
        """Estimate the radius at which half of the windows contain at least one vector."""
        gaps = np.abs(
            self._positions.imag[np.maximum(np.array(at) - 1, 0)] - centres.ravel()
        )
        return max(
            np.median(gaps) / self._hashing.half_width,
            1e-12 * np.abs(centres).max(),
            1e-300,
        )


def _to_search_keys(values: np.ndarray) -> np.ndarray:
    """Encode (projection index, value) pairs as complex sort keys.

    Complex numbers sort by their real part first, so one ``searchsorted`` call covers all projections.
    """
    keys = np.empty(values.shape, complex)
    keys.real, keys.imag = np.arange(len(values))[:, None], values
    return keys


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    hashing: LshConfig = LshConfig(),
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a one-based ``rank``, ``neighbour_id`` and the exact Euclidean ``distance``.

    Both DataFrames need an integer ``key`` and a ``vector`` column; other columns are ignored. Self-matches are
    excluded, ties are broken by the smaller key, and if there are fewer than ``k`` candidates all are returned. Rows
    are dropped if the key is null or the vector is null, empty, all zeros or has a null or non-finite component. Only
    vectors of the same dimension are compared, and repeated keys are deduplicated by keeping the smallest vector.

    Each shard's vectors and index take about ``shard_bytes``. Larger shards reduce query replication.
    """
    vectors, n_vectors, n_components = _deduplicate_vectors(
        _filter_valid_vectors(vectors, key, vector)
    )
    queries, *_ = _deduplicate_vectors(_filter_valid_vectors(queries, key, vector))
    n_bytes = 8 * n_components + 24 * hashing.projections * n_vectors
    n_shards = max(
        math.ceil(n_bytes / shard_bytes), min(n_vectors // _FEW_VECTORS, _FEW_SHARDS), 1
    )
    sharded_df = vectors.withColumns(
        {"is_query": F.lit(0), "shard": F.pmod(F.xxhash64("id"), F.lit(n_shards))}
    )
    replicated_df = queries.withColumns(
        {
            "is_query": F.lit(1),
            "shard": F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))),
        }
    )
    sorted_df = (
        sharded_df.union(replicated_df)
        .repartition("dimension", "shard")
        .sortWithinPartitions(_SORT_COLUMNS)
    )
    candidates_df = map_batches(
        sorted_df,
        partial(_search_shards, hashing, k),
        "query_id long, id long, distance double",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias("neighbour_id"), "distance"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = rows.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("dimension", F.size("vector"))


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the smallest vector per id and dimension, along with the vector count and total component count.

    All rows with the same id would land in one task, so duplicates are aggregated first. If there are no
    duplicates, no vectors are shuffled here.
    """
    counts_df = rows.groupBy("id", "dimension").count()
    n_distinct, n_components, max_count = counts_df.agg(
        F.count("*"), F.sum("dimension"), F.max("count")
    ).first()
    if n_distinct and max_count > 1:
        rows = (
            rows.groupBy("id", "dimension")
            .agg(F.min("vector").alias("vector"))
            .select(rows.columns)
        )
    return rows, n_distinct, n_components or 0


def _search_shards(
    hashing: LshConfig, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's vectors, then run the queries that follow them in the sorted partition."""
    index = indexed_shard = None
    for (*shard, is_query), chunks in groupby(
        _split_at_group_boundaries(batches),
        lambda chunk: [chunk[name][0].as_py() for name in _SORT_COLUMNS],
    ):
        if not is_query:
            index, indexed_shard = (
                ProjectionIndex(
                    *_to_ids_and_matrix(pa.concat_batches(list(chunks))), hashing
                ),
                shard,
            )
        elif shard == indexed_shard:
            for query_ids, queries in map(_to_ids_and_matrix, chunks):
                neighbour_ids, distances, _ = zip(
                    *(
                        index.search(query, k, query_id)
                        for query_id, query in zip(query_ids, queries)
                    )
                )
                repeated_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
                yield pa.record_batch(
                    {
                        "query_id": repeated_ids,
                        "id": np.hstack(neighbour_ids),
                        "distance": np.hstack(distances),
                    }
                )


def _split_at_group_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds either vectors or queries from a single shard."""
    for batch in batches:
        sort_keys = np.stack([batch[name].to_numpy() for name in _SORT_COLUMNS])
        boundaries = np.flatnonzero(
            np.diff(sort_keys, prepend=-1, append=-1).any(axis=0)
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))


def _to_ids_and_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), pc.list_flatten(rows["vector"]).to_numpy().reshape(
        len(rows), -1
    )
