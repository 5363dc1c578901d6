"""Mitigate data skew when a hot key, such as a pooled company account, holds a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.sources.scratch import materialize

BROADCAST_ROW_LIMIT = 100_000

# Keys above this share of the rows are too large to group in one task. At most 10,000 keys can qualify.
GROUPING_SHARE = 0.0001
# Keys above this share are salted in joins. At most 1,000 keys can qualify.
SALTING_SHARE = 0.001
NUM_SALTS = 256
# Keys above this share are worth joining separately. Adaptive query execution (AQE) handles milder skew.
JOINING_SHARE = 0.01
# Grouping and sorting this many narrow rows takes 100 to 200 MB in one task.
ROWS_PER_TASK = 250_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_LISTED_KEYS = 10_000


def is_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Return whether ``df`` has at most ``row_limit`` rows, reading only enough rows to decide."""
    return df.select().offset(row_limit).isEmpty()


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``row_limit`` rows. Larger tables fall back to a shuffle join."""
    return F.broadcast(df) if is_small(df, row_limit) else df


def find_hot_keys(rows: DataFrame, keys: Sequence[str], share: float) -> Column | None:
    """Return a predicate matching the keys with at least ``share`` of the rows, or None if there are none.

    Hot keys are detected by sampling. This is safe because they only affect how work is distributed, never results.
    """
    return find_hot_keys_per_key_set(rows, [keys], share)[0]


def find_hot_keys_per_key_set(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], share: float
) -> list[Column | None]:
    """Return the :func:`find_hot_keys` predicate for each set of key columns, in a single pass."""
    return sample_keys(rows, key_sets, share).is_heavy if key_sets else []


class KeySample(NamedTuple):
    """The estimated row count and the :func:`find_hot_keys` predicate for each set of key columns."""

    n_rows: int
    is_heavy: list[Column | None]


def sample_keys(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], share: float
) -> KeySample:
    """Estimate the row count and detect hot keys in a single pass."""
    dtypes = dict(rows.dtypes)
    hash_exprs = [
        f"xxhash64({', '.join(f'cast({key} AS {dtypes[key]})' for key in keys)})"
        for keys in key_sets
    ]
    sample = rows.select(*sorted({key for keys in key_sets for key in keys})).sample(
        _SAMPLE_FRACTION, seed=0
    )
    hashed = sample.selectExpr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (place, code)"
    )
    counts = hashed.groupingSets(
        [["place", "code"], ["place"]], "place", "code"
    ).count()
    limit = len(hash_exprs) * (1 + int(1 / share))
    top_counts = (
        counts.filter(f"count >= {_MIN_SAMPLED_ROWS}")
        .orderBy(F.desc("count"))
        .take(limit)
    )
    total = max((size for *_, size in top_counts), default=0)
    hot_hashes = [
        sorted(
            f"{key_hash}L"
            for pos, key_hash, size in top_counts
            if pos == index and key_hash is not None and size >= share * total
        )
        for index in range(len(hash_exprs))
    ]
    predicates = [
        F.expr(f"{expr} IN ({', '.join(hashes)})") if hashes else None
        for expr, hashes in zip(hash_exprs, hot_hashes)
    ]
    return KeySample(round(total / _SAMPLE_FRACTION), predicates)


def find_large_keys(rows: DataFrame, key: str, size: int) -> Column | None:
    """Return a predicate matching integer key values with more than about ``size`` rows, or None if there are none.

    Keys are detected by sampling. If there are too many to list, it matches all rows, so unmatched keys are always small.
    """
    counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    large_keys = counts.filter(F.col("count") >= size * _SAMPLE_FRACTION).take(
        _LISTED_KEYS + 1
    )
    if len(large_keys) > _LISTED_KEYS:
        return F.lit(True)
    return (
        F.expr(
            f"{key} IN ({', '.join(f'{value}L' for value, _ in sorted(large_keys))})"
        )
        if large_keys
        else None
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on null-safe keys, with a plan that qualifies for AQE skew join optimization.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. The null-safe keys guarantee both, even
    when ``lookup`` was just aggregated by the same columns.
    """
    aliases = {name: f"lookup_{name}" for name in on}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def skewed_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` of potentially skewed ``facts`` to a ``lookup`` with a few rows per key.

    Facts with a hot key (at most 100 keys) avoid a shuffle: their lookup rows are broadcast after a size check.
    Hot keys are sampled from ``facts``, or from ``like`` if given, a cheaper-to-read DataFrame with the same keys.
    """
    is_hot = find_hot_keys(facts if like is None else like, on, JOINING_SHARE)
    if is_hot is None:
        return lookup_join(facts, lookup, on, how)
    hot_joined = lookup_join(
        facts.filter(is_hot),
        broadcast_if_small(materialize(lookup.filter(is_hot))),
        on,
        how,
    )
    return lookup_join(facts.filter(~is_hot), lookup, on, how).unionByName(hot_joined)


def salt(is_hot: Column | None, spread_by: str) -> Column:
    """Return a salt column: the hash of ``spread_by`` modulo ``NUM_SALTS`` for hot keys, and 0 otherwise."""
    return (
        F.lit(0)
        if is_hot is None
        else F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(NUM_SALTS))).otherwise(0)
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    is_hot: Column | None,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a :func:`lookup_join` with hot keys salted across many tasks. Unlike a split, it reads ``facts`` only once."""
    if is_hot is None:
        return lookup_join(facts, lookup, [key], how)
    salted = facts.withColumn("salt", salt(is_hot, spread_by))
    return lookup_join(salted, _explode_salts(lookup, is_hot), [key, "salt"], how).drop(
        "salt"
    )


def bounded_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    is_hot: Column | None,
    spread_by: str,
    n_rows: int,
) -> DataFrame:
    """Inner-join about ``n_rows`` facts to ``lookup`` using salting and :func:`repartition_by_row_count`. Not null-safe."""
    join_keys = [key]
    if is_hot is not None:
        join_keys = [key, "salt"]
        facts = facts.withColumn("salt", salt(is_hot, spread_by))
        lookup = _explode_salts(lookup, is_hot)
    return (
        repartition_by_row_count(facts, join_keys, n_rows)
        .join(repartition_by_row_count(lookup, join_keys, n_rows), join_keys)
        .drop("salt")
    )


def _explode_salts(lookup: DataFrame, is_hot: Column) -> DataFrame:
    return lookup.withColumn(
        "salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))),
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, using enough partitions to bound the rows per task.

    AQE alone cannot enforce this: it sizes partitions by compressed bytes, while a hash table needs many times
    that much memory, and it never creates more partitions than the session's shuffle partition setting.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = cores * math.ceil(n_rows / ROWS_PER_TASK / cores)
    return (
        rows.repartition(n_partitions, *keys)
        if n_rows > ROWS_PER_TASK
        else rows.repartition(*keys)
    )


@dataclass(frozen=True)
class Split:
    """A DataFrame split into hot-key rows (``heavy``) and the remaining rows, partitioned by key (``ordinary``).

    Grouping ``ordinary`` by columns that include the key needs no further shuffle, while ``heavy`` is
    shuffled on each step's finer-grained keys. Even after :meth:`union`, an ordinary key's rows stay
    colocated, so partial aggregation by key reduces them to one row before the shuffle.
    """

    ordinary: DataFrame
    heavy: DataFrame
    key: str
    is_heavy: Column
    n_rows: int = 0

    @classmethod
    def by_key(
        cls, rows: DataFrame, key: str, is_hot: Column | None, n_rows: int = 0
    ) -> "Split":
        """Split ``rows`` on ``is_hot``. Pass an estimated ``n_rows`` to bound the number of ordinary rows per task."""
        is_hot = F.lit(False) if is_hot is None else is_hot
        return cls(
            repartition_by_row_count(rows.filter(~is_hot), [key], n_rows),
            rows.filter(is_hot),
            key,
            is_hot,
            n_rows,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Split":
        return replace(self, ordinary=func(self.ordinary), heavy=func(self.heavy))

    def join(self, lookup: DataFrame, how: str) -> "Split":
        """Join a ``lookup`` with a few rows per key without reshuffling. Only its hot-key rows are broadcast.

        When partitions are sized by row count, the ordinary rows use a shuffle hash join to avoid a sort.
        """
        is_bounded = self.n_rows > ROWS_PER_TASK
        ordinary = self.ordinary.join(
            lookup.hint("shuffle_hash") if is_bounded else lookup, self.key, how
        )
        heavy = self.heavy.join(
            broadcast_if_small(lookup.filter(self.is_heavy)), self.key, how
        )
        return replace(self, ordinary=ordinary, heavy=heavy)

    def union(self) -> DataFrame:
        return self.ordinary.unionByName(self.heavy)
