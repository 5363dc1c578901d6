"""Incremental helpers that keep results exact across micro-batches, including batches replayed after a failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.skew import broadcast_if_small, lookup_join
from cardpulse.sources.scratch import materialize
from cardpulse.sources.tables import Table

# Number of slots (partitions) per customer journal bucket. Batches are assigned to slots round-robin.
JOURNAL_SLOTS = 8


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, emitting the row with the lowest ``seq_no`` in the batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary row within a batch, so an aggregation selects the row instead.
    A key is new if and only if its earliest and latest batch timestamps are equal.
    """
    agg_exprs = [
        F.expr(f"min_by({name}, seq_no) AS {name}")
        for name in rows.columns
        if name not in keys
    ]
    timestamped_df = rows.withColumn("batch_time", F.current_timestamp())
    agg_df = timestamped_df.groupBy(*keys).agg(
        *agg_exprs, F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return agg_df.filter("is_new").select(*rows.columns)


def update_running_totals(
    existing_df: DataFrame | None,
    batch_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Return updated running totals of every non-key column for the keys in a batch.

    Each stored row records the last batch ID applied to it, so a replayed batch is not double-counted.
    """
    total_cols = [name for name in batch_df.columns if name not in keys]
    if existing_df is not None:
        sum_exprs = [
            f"CASE WHEN batch_id IS NULL THEN {name} WHEN batch_id = {batch_id} THEN stored.{name}"
            f" ELSE stored.{name} + {name} END AS {name}"
            for name in total_cols
        ]
        previous_df = existing_df.select(
            *keys, "batch_id", F.struct(*total_cols).alias("stored")
        )
        batch_df = lookup_join(batch_df, previous_df, keys).selectExpr(
            *keys, *sum_exprs
        )
    return batch_df.withColumn("batch_id", F.lit(batch_id))


@dataclass(frozen=True)
class Journal:
    """A table partitioned by batch ID, so a replayed batch overwrites its own partition."""

    table: Table

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self.table.replace_partitions(
            rows.withColumn("batch_id", F.lit(batch_id)), [batch_id]
        )

    def batches_with(self, condition: Column) -> list[int]:
        """Return the IDs of batches that contain a row matching ``condition``."""
        if not self.table.exists():
            return []
        return [
            batch_id
            for (batch_id,) in self.table.read()
            .filter(condition)
            .select("batch_id")
            .distinct()
            .collect()
        ]


@dataclass(frozen=True)
class CustomerJournal:
    """Full row history, hash-bucketed by customer, for jobs that need a customer's earlier rows.

    Each batch reads only its customers' buckets and is compacted into one slot per bucket, so the file count
    scales with data volume rather than with the number of batches.
    """

    table: Table
    buckets: int

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, replacing any rows from a previous attempt, and return the materialized batch."""
        spark = self.table.spark
        rows, slot_offset = materialize(rows, spark), batch_id % JOURNAL_SLOTS
        slot = _bucket(self.buckets) * JOURNAL_SLOTS + slot_offset
        self.table.merge(
            remove=F.broadcast(
                spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch_id")
            ),
            insert=rows.withColumns({"batch_id": F.lit(batch_id), "slot": slot}),
            partitions=[
                bucket * JOURNAL_SLOTS + slot_offset
                for bucket in _collect_buckets(rows, self.buckets)
            ],
        )
        return rows

    def customers(self) -> DataFrame:
        """Return the distinct ``customer_id`` values in the journal."""
        return materialize(self.table.read().select("customer_id").distinct())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all of its columns, which must include ``customer_id``."""
        buckets = _collect_buckets(keys_df, self.buckets)
        slots = [
            bucket * JOURNAL_SLOTS + slot_offset
            for bucket in buckets
            for slot_offset in range(JOURNAL_SLOTS)
        ]
        history_df = (
            self.table.read().filter(F.col("slot").isin(slots)).drop("batch_id", "slot")
        )
        return lookup_join(
            history_df,
            broadcast_if_small(keys_df.distinct()),
            keys_df.columns,
            "left_semi",
        )


class AffectedKeys(NamedTuple):
    """The keys affected by a batch and the buckets that contain them."""

    keys: DataFrame
    buckets: list[int]


@dataclass(frozen=True)
class CustomerTable:
    """A table hash-bucketed by customer, so each batch reads and rewrites only the affected buckets.

    Rows are filtered by ``admit`` before they are written.
    """

    table: Table
    buckets: int
    admit: Callable[[DataFrame], DataFrame]

    def affected_by(self, rows: DataFrame, *extra_keys: str) -> AffectedKeys:
        """Return the distinct keys in ``rows`` (``customer_id`` plus any ``extra_keys``) and their buckets."""
        return AffectedKeys(
            rows.select("customer_id", *extra_keys).distinct(),
            _collect_buckets(rows, self.buckets),
        )

    def stored(self, affected: AffectedKeys) -> DataFrame | None:
        """Read the affected buckets, or return ``None`` if the table does not exist yet."""
        return (
            self.table.read().filter(F.col("bucket").isin(affected.buckets))
            if self.table.exists()
            else None
        )

    def replace(self, affected: AffectedKeys, rows: DataFrame) -> None:
        """Replace all rows for the affected keys, deleting keys that are absent from ``rows``."""
        insert_df = self.admit(rows).withColumn("bucket", _bucket(self.buckets))
        self.table.merge(
            remove=affected.keys, insert=insert_df, partitions=affected.buckets
        )


def _bucket(num_buckets: int) -> Column:
    return F.expr(f"pmod(hash(customer_id), {num_buckets})")


def _collect_buckets(rows: DataFrame, num_buckets: int) -> list[int]:
    return [
        bucket for (bucket,) in rows.select(_bucket(num_buckets)).distinct().collect()
    ]
