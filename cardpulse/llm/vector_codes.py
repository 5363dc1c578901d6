"""Product quantisation in exact integer arithmetic: each vector is stored as one byte per subvector.

Components are quantised to an integer grid, so each dimension has few distinct values regardless of the number of
vectors. Each batch dictionary-encodes every dimension and builds lookup tables of squared differences to all centroids.
A subvector's distances to all centroids are then the sum of one table row per dimension, with no multiplication.

Each training iteration is a single pass that does not shuffle vectors: tasks emit only partial sums per centroid.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import ragged
from cardpulse.llm.batches import group_batches_by_size, map_batches, with_computed

#: A centroid index must fit in one byte.
MAX_ENTRIES = 256

#: Size, in bytes, of a batch of vectors that shares dictionaries and lookup tables.
_BATCH_BYTES = 8 << 20
#: Approximate limit on lookup table cells per subspace, regardless of the number of distinct values.
_TABLE_CELLS = 1 << 23
#: Subvectors processed at a time, so that their distances stay in the CPU cache while table rows are summed.
_ROW_BATCH_SIZE = 256

_LONG_LIMIT = 2**63


@dataclass(frozen=True)
class Codebooks:
    """``entries[subspace, index]`` is a centroid on the grid, where a component x maps to ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def on_grid(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of encodable vectors and their quantised components, indexed by vector, subspace and position."""
        is_valid = (
            pc.list_value_length(vectors).fill_null(0).to_numpy() == self.dimension
        ) & (self.entries.size > 0)
        components = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
        n_parts, _, subvector_dim = self.entries.shape
        points = components.reshape(is_valid.sum(), n_parts, subvector_dim)
        in_range = (np.abs(points) < _LONG_LIMIT / self.scale).all(axis=(1, 2))
        is_valid[np.flatnonzero(is_valid)] = in_range
        return is_valid, np.floor(points[in_range] * self.scale).astype(np.int64)

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index for each subvector, and each vector's total squared distance."""
        indices = np.zeros(points.shape[:2], np.uint8)
        errors = np.zeros(len(points), object)
        for subspace, entries in enumerate(self.entries if len(points) else []):
            indices[:, subspace], distances = nearest_entries(
                points[:, subspace], entries
            )
            errors += distances.astype(object)
        return indices, errors


def nearest_entries(
    subvectors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each subvector's nearest centroid (the first on ties) and the exact squared distance."""
    dictionaries, codes = zip(
        *(np.unique(dimension, return_inverse=True) for dimension in subvectors.T)
    )
    if (
        sum(map(len, dictionaries)) * len(entries) > _TABLE_CELLS
        and len(subvectors) > 1
    ):
        partial_results = (
            nearest_entries(half, entries) for half in np.array_split(subvectors, 2)
        )
        return tuple(map(np.concatenate, zip(*partial_results)))

    low = int(min(subvectors.min(), entries.min(), 0))
    high = int(max(subvectors.max(), entries.max(), 0))
    dtype = _narrowest_exact_dtype((high - low) ** 2 * subvectors.shape[1])
    tables = [
        np.square(values.astype(dtype)[:, None] - centroid_values.astype(dtype))
        for values, centroid_values in zip(dictionaries, entries.T, strict=True)
    ]
    indices = np.empty(len(subvectors), np.int64)
    errors = np.empty(len(subvectors), dtype)
    for start in range(0, len(subvectors), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        distances = tables[0][codes[0][rows]]
        for table, code in zip(tables[1:], codes[1:], strict=True):
            distances += table[code[rows]]
        indices[rows], errors[rows] = distances.argmin(axis=1), distances.min(axis=1)
    return indices, errors


def fit(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1_024,
) -> Codebooks:
    """Train a codebook for each of ``n_parts`` equal, contiguous subspaces by running k-means on all vectors.

    Centroids are initialised from the ``n_entries`` vectors with the smallest keys, or from all vectors if there are
    fewer. Each iteration updates every centroid to the mean of its assigned subvectors, rounded down; centroids of
    empty clusters are unchanged.

    Vectors that :func:`encode` cannot encode are ignored. The dimension is the most common vector length divisible by
    ``n_parts``, taking the shorter on ties. Duplicate rows are all counted, equal keys are ordered by vector, and null
    keys sort last. If there are no valid vectors, the codebooks are empty and encode nothing.
    """
    if not (n_parts > 0 and scale > 0 and 0 < n_entries <= MAX_ENTRIES):
        raise ValueError(
            f"n_parts and scale must be positive, and n_entries from 1 to {MAX_ENTRIES}"
        )
    input_df = vectors.select(
        F.col(key).alias("key"), _to_double_array(vector).alias("vector")
    )
    length = F.size("vector").alias("length")
    in_range = F.forall(
        "vector", lambda component: F.abs(component) < _LONG_LIMIT / scale
    )
    valid_df = input_df.filter((length > 0) & (length % n_parts == 0) & in_range)
    # The minimum keys of the hash buckets give an upper bound on the seed keys, so not every task has to emit a top N.
    buckets = valid_df.groupBy(length, F.pmod(F.hash("key"), F.lit(8 * n_entries)))
    by_length = buckets.agg(F.count("*").alias("n"), F.min("key").alias("key")).groupBy(
        "length"
    )
    key_bound = F.get(F.sort_array(F.collect_list("key")), n_entries - 1).alias("bound")
    most_common = (
        by_length.agg(F.sum("n").alias("n"), key_bound)
        .orderBy(F.desc("n"), "length")
        .first()
    )
    if most_common is None:
        return Codebooks(np.empty((n_parts, 0, 0), np.int64), scale)

    candidates_df = (
        valid_df
        if most_common.bound is None
        else valid_df.filter(F.col("key") <= most_common.bound)
    )
    seed_rows = (
        candidates_df.filter(length == most_common.length)
        .orderBy(F.asc_nulls_last("key"), "vector")
        .take(n_entries)
    )
    initial_centroids = np.floor(
        np.array([row.vector for row in seed_rows]) * scale
    ).astype(np.int64)
    codebooks = Codebooks(
        initial_centroids.reshape(len(seed_rows), n_parts, -1).swapaxes(0, 1), scale
    )
    for _ in range(rounds):
        codebooks = _update_centroids(input_df.select("vector"), codebooks)
    return codebooks


def encode(
    vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error in grid units).

    Ties go to the first centroid. Both columns are null if the vector is null, does not match the codebook dimension,
    or has a component that is null, is not finite or overflows 64 bits when quantised. An error that overflows 64 bits
    is also null. All rows are kept, and existing columns with the same names are overwritten.
    """

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        is_valid, points = codebooks.on_grid(batch)
        indices, errors = codebooks.assign(points)
        codes = ragged.to_binary_array(
            indices.ravel(), np.arange(len(points) + 1) * indices.shape[1]
        )
        return [
            _scatter_with_nulls(values, is_valid)
            for values in (codes, pa.array(errors, pa.int64(), errors >= _LONG_LIMIT))
        ]

    return with_computed(
        vectors,
        _to_double_array(vector),
        encode_batch,
        "code binary, error long",
        _BATCH_BYTES,
    )


def decode(rows: DataFrame, codebooks: Codebooks, code: str = "code") -> DataFrame:
    """Add ``decoded``, the centre of the grid cell that each code represents. Null or invalid codes decode to null."""
    n_parts, n_entries, _ = codebooks.entries.shape

    def decode_batch(codes: pa.Array) -> list[pa.Array]:
        is_valid = pc.binary_length(codes).fill_null(0).to_numpy() == n_parts
        indices = ragged.flat_bytes(codes.filter(is_valid))[0].reshape(-1, n_parts)
        is_valid[np.flatnonzero(is_valid)] = in_range = (indices < n_entries).all(
            axis=1
        )
        components = (
            codebooks.entries[np.arange(n_parts), indices[in_range]] + 0.5
        ) / codebooks.scale
        return [
            _scatter_with_nulls(
                ragged.to_list_array(
                    components.ravel(),
                    np.arange(in_range.sum() + 1) * codebooks.dimension,
                ),
                is_valid,
            )
        ]

    return with_computed(rows, code, decode_batch, "decoded array<double>")


def _to_double_array(vector: str) -> Column:
    return F.col(vector).cast("array<double>")


def _narrowest_exact_dtype(max_value: int) -> type:
    """Return the narrowest dtype that holds ``max_value``, falling back to arbitrary-precision Python integers."""
    return next(
        (dtype for dtype in (np.int32, np.int64) if max_value <= np.iinfo(dtype).max),
        object,
    )


def _scatter_with_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    """Place ``values`` in order at the positions where ``is_valid`` is true, with nulls elsewhere."""
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. The driver collects each centroid's component sums followed by its count."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    shape = (n_parts, n_entries, subvector_dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in map(
            pa.concat_batches, group_batches_by_size(batches, _BATCH_BYTES)
        ):
            _, points = codebooks.on_grid(batch["vector"])
            sums = np.zeros(
                shape,
                _narrowest_exact_dtype(
                    len(points) * int(np.abs(points).max(initial=1))
                ),
            )
            points_with_count = np.pad(
                points, [(0, 0), (0, 0), (0, 1)], constant_values=1
            ).astype(sums.dtype)
            np.add.at(
                sums,
                (np.arange(n_parts), codebooks.assign(points)[0]),
                points_with_count,
            )
            totals += sums.astype(object)
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells, "total": pa.array(totals.ravel()[cells], pa.decimal128(38))}
        )

    totals = np.zeros(shape, object)
    partial_sums_df = map_batches(
        vectors, compute_partial_sums, "cell long, total decimal(38)"
    )
    for cell, total in partial_sums_df.groupBy("cell").sum("total").collect():
        totals.flat[cell] = int(total)
    sums = totals[..., :subvector_dim]
    counts = totals[..., subvector_dim:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means.astype(np.int64))
