"""Runtime context for streaming jobs: input sources, output tables and query startup."""

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardpulse.operators import consent
from cardpulse.plans.inputs import CleanedFeeds, read_blocked_customers, exclude_blocked
from cardpulse.rules import DEFAULT_RULES, Rules
from cardpulse.sources import files
from cardpulse.sources.csv_files import READ_OPTIONS
from cardpulse.sources.feeds import dataset_name
from cardpulse.sources.schemas import INPUTS
from cardpulse.sources.scratch import materialize, scratch_scope
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse
from cardpulse.streaming.incremental import CustomerJournal, CustomerTable, Journal

# Duplicates can arrive arbitrarily late, so state never expires and must be kept on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def read(self) -> DataFrame:
        """Read the current contents of the output table."""
        return self.table.read().drop("batch_id", "bucket")

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Live:
    """Input, output and trigger configuration for a streaming job.

    New files land in ``<inbox>/<dataset>/``, each feed in ``seq_no`` order. ``static`` provides the
    static tables and the score date. With a trigger ``interval`` such as ``"1 minute"``, the job
    keeps running; otherwise it processes the available data and stops. ``buckets`` sets the number
    of state partitions and customer hash buckets.
    """

    inbox: str
    static: CleanedFeeds
    warehouse: Warehouse
    rules: Rules = DEFAULT_RULES
    file_format: str = "parquet"
    interval: str | None = None
    buckets: int = 200
    files_per_batch: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read(self, feed: str) -> DataFrame:
        reader = self.spark.readStream.schema(INPUTS[feed]).format(self.file_format)
        if self.file_format == "csv":
            reader = reader.options(**READ_OPTIONS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(f"{self.inbox}/{dataset_name(feed)}")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(
            self.spark, self.warehouse.path(f"live/{name}"), partition_by=partition_by
        )

    def journal(self, name: str) -> Journal:
        return Journal(self.table(name, partition_by="batch_id"))

    def customer_journal(self, name: str) -> CustomerJournal:
        return CustomerJournal(self.table(name, partition_by="slot"), self.buckets)

    def customer_table(self, name: str) -> CustomerTable:
        return CustomerTable(
            self.table(name, partition_by="bucket"), self.buckets, self._without_blocked
        )

    def start(
        self,
        rows: DataFrame,
        table: Table,
        on_batch: Callable[[DataFrame, int], None],
        on_later_date: Callable[[], None],
        on_consent_change: Callable[[DataFrame], None] | None = None,
    ) -> LiveTable:
        """Start the query that maintains ``table``, resuming from its checkpoint.

        If the score date has advanced since the last run, ``on_later_date`` first updates the existing rows. If the
        opt-out registry has changed at startup or before any batch, ``on_consent_change`` receives the IDs of the
        customers to recompute. All three callbacks must be idempotent.
        """

        def sync_consent() -> None:
            if on_consent_change:
                self._follow_registry(
                    f"{checkpoint}.registry", table, on_consent_change
                )

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            sync_consent()
            with scratch_scope(self.spark):
                on_batch(batch_df, batch_id)

        checkpoint = self.warehouse.path(f"_progress/{table.name}")
        self._resume(f"{checkpoint}.started", table, on_later_date)
        sync_consent()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .trigger(**trigger)
            .option("checkpointLocation", checkpoint)
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_DEFAULTS.items()
        }
        # A query copies the session config when it starts, so the overrides are only needed during startup.
        with _temporary_conf(
            self.spark, {**settings, "spark.sql.shuffle.partitions": str(self.buckets)}
        ):
            return LiveTable(writer.foreachBatch(run_batch).start(), table)

    def _without_blocked(self, rows: DataFrame) -> DataFrame:
        """Exclude blocked customers so that new activity does not recreate their purged results."""
        return exclude_blocked(rows, read_blocked_customers(self.warehouse))

    def _follow_registry(
        self, version_path: str, table: Table, rescore: Callable[[DataFrame], None]
    ) -> None:
        """Delete rows for blocked customers and restore rows for reinstated ones, once per registry version.

        Every registry update writes new files, so a hash of the file names identifies the version without a scan.
        """
        registry = self.warehouse.table("opt_out_status")
        if not (registry.exists() and table.exists()):
            return
        registry_df = registry.read()
        version = hashlib.sha256(
            " ".join(sorted(registry_df.inputFiles())).encode()
        ).hexdigest()
        if (
            files.exists(self.spark, version_path)
            and files.read_text(self.spark, version_path) == version
        ):
            return
        with scratch_scope(self.spark):
            to_purge_df = consent.get_blocked_customers(registry_df).join(
                table.read(), "customer_id", "left_semi"
            )
            customers_df = materialize(
                to_purge_df.union(consent.get_reinstated_customers(registry_df))
            )
            if not customers_df.isEmpty():
                rescore(customers_df)
        files.write_text(self.spark, version_path, version)

    def _resume(
        self, metadata_path: str, table: Table, on_later_date: Callable[[], None]
    ) -> None:
        """Update existing rows to the score date. Raise if the date moved backwards or the bucket count changed."""
        requested = {
            "score_date": str(self.static.as_of),
            "buckets": self.buckets,
            "is_current": True,
        }
        saved_json = (
            files.read_text(self.spark, metadata_path)
            if files.exists(self.spark, metadata_path)
            else ""
        )
        if saved_json:
            previous = json.loads(saved_json)
            if previous == requested:
                return
            previous_date = previous["score_date"]
            previous_buckets = previous["buckets"]
            if (
                previous_date > requested["score_date"]
                or previous_buckets != self.buckets
            ):
                raise ValueError(
                    f"this job last ran with score date {previous_date} and {previous_buckets} buckets;"
                    f" {self.static.as_of} and {self.buckets} buckets need a new output folder"
                )
        if table.exists():
            # Record the new date first, so a failed run cannot resume with the old date on already updated rows.
            files.write_text(
                self.spark,
                metadata_path,
                json.dumps({**requested, "is_current": False}),
            )
            with scratch_scope(self.spark):
                on_later_date()
        files.write_text(self.spark, metadata_path, json.dumps(requested))


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
