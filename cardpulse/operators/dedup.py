"""Deduplication by key. Every variant reduces each key's rows before shuffling full rows, regardless of skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardpulse.operators.membership import with_suspect_flag
from cardpulse.operators.skew import repartition_by_row_count, skewed_lookup_join
from cardpulse.sources.scratch import materialize


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str = "seq_no"
) -> DataFrame:
    """Return the row with the smallest ``order`` per key. Tied rows must be exact duplicates.

    Fixed-width values use a hash aggregate. String values require a sort, which is fastest when
    the first key has the highest cardinality.
    """
    value_fields = [field for field in rows.schema if field.name not in keys]
    if any(isinstance(field.dataType, StringType) for field in value_fields):
        return _top_per_key(rows, keys, F.asc(order))
    agg_exprs = [
        F.expr(f"min_by({field.name}, {order}) AS {field.name}")
        for field in value_fields
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*rows.columns)


def drop_sparse_duplicates(
    rows: DataFrame, keys: Sequence[str], n_rows: int, like: DataFrame | None = None
) -> DataFrame:
    """Variant of :func:`first_per_key` for about ``n_rows`` wide rows. Only possible duplicates are sorted and shuffled.

    Candidates are found by key hash in one pass over ``rows`` or over ``like``, which must contain each key at
    least as often. Hash collisions are harmless. ``rows`` is read two more times, so pass a materialized DataFrame.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    hashes_df = repartition_by_row_count(
        (rows if like is None else like).select(key_hash), ["key_hash"], n_rows
    )
    duplicate_hashes_df = (
        hashes_df.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    flagged_df = with_suspect_flag(rows.select("*", key_hash), [duplicate_hashes_df])
    unique_df, suspect_df = (
        flagged_df.filter(condition).select(*rows.columns)
        for condition in ("NOT is_suspect", "is_suspect")
    )
    return unique_df.union(first_per_key(suspect_df, keys))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq_no",)
) -> DataFrame:
    """Return the row with the largest ``order`` per key, with nulls lowest. Tied rows must be exact duplicates."""
    return _top_per_key(rows, keys, *map(F.desc, order))


def _top_per_key(rows: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    # Spark also applies the row_number limit map-side, so a hot key shuffles only one row per map task.
    ranked_df = rows.withColumn(
        "version_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter("version_no = 1").drop("version_no")


def find_duplicates(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the rows that :func:`first_per_key` would drop, with ``kept_seq_no`` identifying the retained row.

    ``row_id`` names a unique integer column. ``rows`` is read twice, so pass a materialized DataFrame.
    """
    duplicate_keys_df = (
        rows.groupBy(*keys)
        .agg(
            F.min_by(row_id, "seq_no").alias("kept_id"),
            F.min("seq_no").alias("kept_seq_no"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    versions_df = skewed_lookup_join(
        rows, materialize(duplicate_keys_df), keys, "inner"
    )
    return versions_df.filter(f"{row_id} != kept_id").select(
        *rows.columns, "kept_seq_no"
    )
