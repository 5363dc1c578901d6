"""Pack training batches with minimal padding, using optimal length buckets and a per-batch token budget.

Documents are split into sequences and materialised with their token ids, so nothing is tokenised twice. Each bucket is
hash-partitioned into *shards*; the length histogram and shard sizes only read the narrow columns of that table. The ids
are then shuffled once, by shard, and assigned to batches by row number. Only batches that span shards are reshuffled.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardpulse.llm import ragged
from cardpulse.llm.batches import with_computed
from cardpulse.llm.expressions import nested_literal, let
from cardpulse.operators.skew import GROUPING_SHARE, find_hot_keys
from cardpulse.sources.scratch import materialize

#: Target number of tokens per shard. Shards grow beyond this if needed to stay within MAX_SHARDS.
SHARD_TOKENS = 1 << 21
MAX_SHARDS = 1 << 19
MAX_BUCKETS = 256


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket boundaries that minimise padding.

    Each sequence is padded to its bucket's upper boundary. Uses divide-and-conquer dynamic programming over the
    distinct lengths: the optimal start of the last bucket is monotonic in its end, so each step halves the search range.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths.tolist())])
    # cost[j]: minimum token count, including padding, for the j shortest lengths using the buckets so far.
    cost = np.r_[0, lengths * cum_counts[1:]]
    backpointers = [np.zeros(len(cum_counts), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost = cost
        cost = cost.copy()
        best_start = np.zeros(len(cum_counts), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first, last, low, high = stack.pop()
            if first <= last:
                end = (first + last) // 2
                candidates = slice(low, min(high, end - 1) + 1)
                totals = prev_cost[candidates] + lengths[end - 1] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                best_start[end] = best = low + int(totals.argmin())
                cost[end] = totals[best - low]
                stack += [(first, end - 1, low, best), (end + 1, last, best, high)]
        backpointers.append(best_start)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def plan_batches(
    docs: DataFrame,
    key: str = "doc_id",
    length: str = "n_tokens",
    max_length: int = 4_096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Plan the batches of :func:`pack` from document lengths alone, to evaluate settings. Returns one row per sequence:

    - ``key``, ``token_start`` (zero-based) and ``n_tokens``.
    - ``bucket`` and its ``padded_length``, ``batch_id``, and ``slot`` (the row index within the batch).

    A document with a null or non-positive length gets one row with zero tokens and null batch columns. Duplicate
    rows and rows with a null key each get their own slots. Other columns are ignored.
    """
    _check_limits(max_length, n_buckets, token_budget)
    total = F.greatest(F.col(length).cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    n_tokens = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    sequences = _materialize_sequences(
        docs.select(F.col(key).alias("key"), total.alias("total"))
        .withColumn("token_start", F.explode(starts))
        .select("key", "token_start", n_tokens.alias("n_tokens"))
    )
    assigned = _assign_batch_slots(
        sequences.filter("n_tokens > 0"), n_buckets, token_budget
    )
    return assigned.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    ).select(
        F.col("key").alias(key),
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        "batch_id",
        "slot",
    )


def pack(
    docs: DataFrame,
    pad_id: int,
    key: str = "doc_id",
    token_ids: str = "token_ids",
    id_bytes: int = 4,
    max_length: int = 4_096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Pack all document tokens into padded batches. Returns one row per batch, decodable with :func:`unpack_batch`:

    - ``batch_id`` (zero-based, contiguous), ``bucket`` (zero-based) and its ``padded_length``.
    - ``input_ids``: per slot, a padded row of little-endian unsigned integers of ``id_bytes`` bytes each.
    - ``lengths``, ``keys``, ``digests`` and ``token_starts``: per slot, the unpadded length, the document key, a hash
      of all the document's ids, and the sequence's token offset within the document.

    ``token_ids`` is an array, or binary in the same encoding as ``input_ids``. Documents longer than ``max_length``
    are split, never truncated. A batch holds as many sequences from one bucket as fit in ``token_budget``; only a
    bucket's last batch can be partial. Order is pseudo-random, and deterministic unless thousands of rows are identical.

    Rows with duplicate or null keys keep their own ids and can be distinguished by digest. Rows with null or empty
    ids are dropped, null elements are replaced with ``pad_id``, and other columns are ignored.
    """
    _check_limits(max_length, n_buckets, token_budget)
    padding = pad_id.to_bytes(id_bytes, "little")
    step = max_length * id_bytes

    def split_ids(ids: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(ids), F.lit(step)),
            lambda pos: F.substring(ids, pos, step),
        )

    rows = _pack_token_ids(
        docs.select(F.col(key).alias("key"), F.col(token_ids).alias("ids")),
        pad_id,
        id_bytes,
    )
    sequences = _materialize_sequences(
        rows.filter(F.length("ids") > 0)
        .withColumn("digest", F.xxhash64("ids"))
        .select(
            "key",
            "digest",
            F.posexplode(let(F.col("ids"), split_ids)).alias("part", "ids"),
        )
        .withColumn("token_start", F.col("part").cast("long") * max_length)
        .select(
            "key",
            "digest",
            "token_start",
            F.expr(f"int(length(ids) div {id_bytes}) AS n_tokens"),
            "ids",
        )
    )
    assigned = _assign_batch_slots(sequences, n_buckets, token_budget)
    batch_cols = ["batch_id", "bucket", "padded_length"]
    padded = F.rpad(
        "ids", F.col("padded_length").cast("int") * id_bytes, F.lit(padding)
    ).alias("ids")
    slots = F.sort_array(
        F.collect_list(
            F.struct("slot", "n_tokens", "key", "digest", "token_start", padded)
        )
    )
    local_batches = (
        assigned.filter("NOT spans_shards")
        .groupBy("shard", *batch_cols)
        .agg(slots.alias("slots"))
        .drop("shard")
    )
    return local_batches.union(
        assigned.filter("spans_shards").groupBy(batch_cols).agg(slots)
    ).selectExpr(
        *batch_cols,
        "slots.ids AS input_ids",
        "slots.n_tokens AS lengths",
        "slots.key AS keys",
        "slots.digest AS digests",
        "slots.token_start AS token_starts",
    )


def unpack_batch(batch: Row | Mapping) -> np.ndarray:
    """Decode an output row of :func:`pack` into a token id matrix with one row per slot."""
    rows = batch["input_ids"]
    width = batch["padded_length"]
    return np.frombuffer(b"".join(rows), f"<u{len(rows[0]) // width}").reshape(
        len(rows), width
    )


def _check_limits(max_length: int, n_buckets: int, token_budget: int) -> None:
    if not (0 < max_length <= token_budget and 0 < n_buckets <= MAX_BUCKETS):
        raise ValueError(
            f"max_length must be from 1 to token_budget, and n_buckets from 1 to {MAX_BUCKETS}"
        )


def _pack_token_ids(rows: DataFrame, pad_id: int, id_bytes: int) -> DataFrame:
    def encode_ids(id_lists: pa.Array) -> list[pa.Array]:
        ids = (
            id_lists.flatten().fill_null(pad_id).cast(f"uint{8 * id_bytes}").to_numpy()
        )
        return [
            ragged.to_binary_array(
                ids,
                ragged.lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                ),
            )
        ]

    is_array = isinstance(rows.schema["ids"].dataType, ArrayType)
    return with_computed(rows, "ids", encode_ids, "ids binary") if is_array else rows


def _materialize_sequences(sequences: DataFrame) -> DataFrame:
    """Materialise the sequences with a pseudo-random sort key (``draw``) and a unique tiebreaker (``row_no``)."""
    sort_key = F.xxhash64(*sequences.drop("ids").columns)
    return materialize(
        sequences.withColumns(
            {"draw": sort_key, "row_no": F.monotonically_increasing_id()}
        )
    )


def _assign_batch_slots(
    sequences: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``shard``, ``batch_id``, ``slot`` and the batch's ``spans_shards`` flag.

    The broadcast table has one row per shard, so at most ``MAX_SHARDS + MAX_BUCKETS`` rows.
    """
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets)
    sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    )
    rows_per_batch = [token_budget // boundary for boundary in boundaries]
    batch_offsets = np.cumsum(
        [
            0,
            *(
                math.ceil(size / rows)
                for size, rows in zip(sizes, rows_per_batch, strict=True)
            ),
        ]
    )
    n_shards = np.ceil(
        sizes * boundaries / max(SHARD_TOKENS, np.dot(sizes, boundaries) / MAX_SHARDS)
    ).astype(int)

    def get_for_bucket(values: list[int]) -> Column:
        return F.get(nested_literal(values, "array<long>"), "bucket")

    is_hot_key = find_hot_keys(sequences, ["draw"], GROUPING_SHARE)
    shard_key = (
        F.col("draw")
        if is_hot_key is None
        else F.when(is_hot_key, F.xxhash64("row_no")).otherwise(F.col("draw"))
    )
    bucket = F.size(
        F.filter(
            nested_literal(boundaries, "array<long>"),
            lambda boundary: boundary < F.col("n_tokens"),
        )
    )
    sharded = sequences.withColumn("bucket", bucket).withColumn(
        "shard", F.pmod(shard_key, get_for_bucket(n_shards.tolist()))
    )
    shard_stats = sharded.groupBy("bucket", "shard").agg(F.count("*").alias("size"))
    shard_stats = shard_stats.withColumn(
        "stop", F.sum("size").over(Window.partitionBy("bucket").orderBy("shard"))
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("bucket", "shard").orderBy("draw", "row_no")
        )
        - 1
    )
    indexed = sharded.withColumn("number", row_index).join(
        F.broadcast(shard_stats), ["bucket", "shard"]
    )

    position = F.expr("stop - size + number")
    batch_size = get_for_bucket(rows_per_batch)
    batch_start = F.col("number") - position % batch_size
    return indexed.select(
        *sharded.columns,
        get_for_bucket(boundaries).alias("padded_length"),
        (
            get_for_bucket(batch_offsets.tolist())
            + F.call_function("div", position, batch_size)
        ).alias("batch_id"),
        (position % batch_size).alias("slot"),
        ((batch_start < 0) | (batch_start + batch_size > F.col("size"))).alias(
            "spans_shards"
        ),
    )
