"""Jobs for the monthly transaction ledger: ingest correction files, merge them and archive old months."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.dates import months_before
from cardpulse.functions.numbers import money_sum
from cardpulse.operators import ledger
from cardpulse.operators.membership import KeySet
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.rules import DEFAULT_AS_OF
from cardpulse.sources import files
from cardpulse.sources.feeds import read_feed
from cardpulse.sources.scratch import discards_scratch, materialize
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse

# The index's bucket count is derived from the ledger's initial row count, plus spare buckets for growth.
_IDS_PER_BUCKET = 10_000_000
_SPARE_BUCKETS = 7


@discards_scratch
def transaction_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid lines of incoming transaction files to a typed table and quarantine the invalid ones."""
    warehouse = Warehouse(spark, output_dir)
    parsed_df = materialize(
        ledger.parse_lines(read_feed(spark, data_dir, "transaction_files"))
    )
    accepted_df = warehouse.publish(
        "delivered_transactions", ledger.filter_accepted_lines(parsed_df)
    )
    rejected_df = warehouse.quarantine(
        "transaction_files", ledger.filter_rejected_lines(parsed_df), "reject_reason"
    )
    return accepted_df.unionByName(
        rejected_df.drop("line_text"), allowMissingColumns=True
    )


@discards_scratch
def ledger_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert late-arriving and corrected transactions from incoming files into the ledger, and return the ledger."""
    feeds = CleanedFeeds(spark, data_dir, as_of)
    stored_ledger = Ledger(feeds, Warehouse(spark, output_dir))
    parsed_df = ledger.parse_lines(feeds.table("transaction_files"))
    stored_ledger.merge(
        ledger.get_latest_changes(
            ledger.filter_valid_changes(parsed_df, feeds.categories, as_of)
        )
    )
    return stored_ledger.table.read()


@discards_scratch
def ledger_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    live_months: int = 12,
) -> DataFrame:
    """Archive month partitions older than ``live_months``, and return totals per month and store.

    This job owns the live and archive tables, so a warehouse load neither populates them nor restores archived months.
    """
    warehouse = Warehouse(spark, output_dir)
    live = warehouse.table("transactions_live")
    archive = warehouse.table("transactions_archive")
    live.seed(
        lambda: ledger.with_month(
            CleanedFeeds(spark, data_dir, as_of).table("transactions")
        )
    )
    archive_months(
        live, archive, before=months_before(as_of, live_months).replace(day=1)
    )

    combined_df = live.read().withColumn("store", F.lit("live"))
    combined_df = combined_df.unionByName(
        archive.read().withColumn("store", F.lit("archive"))
    )
    return combined_df.groupBy("txn_month", "store").agg(
        F.count("*").alias("txn_count"), money_sum().alias("total_amount")
    )


class Ledger:
    """The ledger table, seeded from the cleaned transactions if missing, and its transaction id index.

    The hash-bucketed index records every month in which an id has appeared. A batch of changes reads the buckets for
    its ids and then only the matching months. The index is updated before a row moves, so an interrupted run cannot
    leave a row unindexed.
    """

    def __init__(self, feeds: CleanedFeeds, warehouse: Warehouse):
        self.table = warehouse.table("ledger")
        self._index = warehouse.table("ledger_index")
        self._feeds, self._date_note = feeds, f"{self.table.path}.as_of"
        if self.table.needs_seed():
            self._note_date()
        self.table.seed(self._opening_rows)
        spark = warehouse.spark
        bucket_count_path = f"{self._index.path}.buckets"
        if self._index.needs_seed():
            files.write_text(
                spark,
                bucket_count_path,
                str(
                    math.ceil(self.table.read().count() / _IDS_PER_BUCKET)
                    + _SPARE_BUCKETS
                ),
            )
        self._bucket = f"pmod(hash(txn_id), {int(files.read_text(spark, bucket_count_path))}) AS bucket"
        self._index.seed(
            lambda: self._entries(self.table.read()).hint("rebalance", "bucket")
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert one change per id, unless the ledger already has a newer version."""
        changes = materialize(changes)
        entries_df = self._entries(changes)
        index_df = self._index.read_partitions(_distinct_values(entries_df, "bucket"))
        existing_df = materialize(KeySet(changes.select("txn_id")).matching(index_df))
        self._index.append(
            entries_df.join(existing_df, entries_df.columns, "left_anti").hint(
                "rebalance", "bucket"
            )
        )
        merge_changes(self.table, changes, _distinct_values(existing_df, "txn_month"))

    def catch_up(self) -> None:
        """Merge cleaned transactions dated after the watermark, as if the ledger were seeded at the current ``as_of``.

        Such a row can replace an uncorrected row with the same id from later in the feed, but never a correction.
        """
        spark = self.table.spark
        watermark_text = (
            files.read_text(spark, self._date_note)
            if files.exists(spark, self._date_note)
            else ""
        )
        watermark = date.fromisoformat(watermark_text) if watermark_text else date.min
        if watermark < self._feeds.as_of:
            self.merge(self._opening_rows().filter(f"txn_date > DATE '{watermark}'"))
            self._note_date()

    def _opening_rows(self) -> DataFrame:
        return ledger.build_initial_ledger(self._feeds.table("transactions"))

    def _note_date(self) -> None:
        files.write_text(self.table.spark, self._date_note, str(self._feeds.as_of))

    def _entries(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("txn_id", "txn_month", self._bucket)


def _distinct_values(rows: DataFrame, partition_column: str) -> list:
    return [value for (value,) in rows.select(partition_column).distinct().collect()]


def merge_changes(
    stored: Table, changes: DataFrame, in_months: list[date] | None = None
) -> None:
    """Upsert changes that are newer than the stored rows, rewriting only their old and new month partitions.

    ``in_months`` lists the partitions that may contain the changed ids, if known. Materialize ``changes`` first, as it
    is read several times. Unchanged rows are copied without a shuffle.
    """
    stored.finish_change()
    existing_df = (
        stored.read() if in_months is None else stored.read_partitions(in_months)
    )
    pending_df = materialize(ledger.find_unapplied_changes(changes, existing_df))
    affected_months_df = (
        pending_df.selectExpr("explode(array(txn_month, stored_month))")
        .dropna()
        .distinct()
    )
    months = [month for (month,) in affected_months_df.collect()]
    if months:
        unchanged_df = KeySet(pending_df.select("txn_id")).others(
            stored.read_partitions(months)
        )
        upserts_df = pending_df.drop("stored_month").hint("rebalance", "txn_month")
        stored.rewrite_partitions(
            unchanged_df.unionByName(upserts_df, allowMissingColumns=True),
            months,
            gather=False,
        )


def archive_months(live: Table, archive: Table, before: date) -> None:
    """Move whole month partitions to the archive. The upsert precedes the delete, so a rerun loses no data."""
    expired_df = live.read().filter(F.col("txn_month") < before)
    months = _distinct_values(expired_df, "txn_month")
    if months:
        archive.upsert(expired_df, ["seq_no"], partitions=months)
        live.replace_partitions(expired_df.limit(0), months)
