"""The cleaning job and its audit trail."""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession

from cardpulse.jobs.parallel import run_in_parallel
from cardpulse.operators import cleaning
from cardpulse.plans.inputs import CleanedFeeds, Inputs
from cardpulse.rules import DEFAULT_AS_OF
from cardpulse.sources.csv_files import read_csv, write_csv
from cardpulse.sources.feeds import is_parquet, read_feed
from cardpulse.sources.schemas import CLEAN_FEEDS
from cardpulse.sources.scratch import (
    discards_scratch,
    materialize,
    create_small_dataframe,
)
from cardpulse.sources.warehouse import Warehouse


@discards_scratch
def clean_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    day_first: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Clean the seven raw exports into CSV datasets, write a JSON report and return a row count summary."""
    feeds = CleanedFeeds(
        spark, data_dir, as_of, day_first=day_first, single_line=single_line
    )
    return write_clean_files(CleanFiles(feeds, Warehouse(spark, output_dir)))


@discards_scratch
def rejected_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Quarantine the raw transactions rejected by cleaning, with the reason and, for duplicates, the retained row."""
    rejected_df = cleaning.get_rejected_transactions(
        read_feed(spark, data_dir, "transactions"), as_of
    )
    return Warehouse(spark, output_dir).quarantine("transactions_raw", rejected_df)


def write_clean_files(clean_files: "CleanFiles") -> DataFrame:
    """Replace ``clean/<feed>.csv``, in gzip files, and ``reports/cleaning.json``. Clean rows are counted as read back."""
    started_at = datetime.now(timezone.utc).isoformat(timespec="seconds")
    feeds = clean_files.feeds
    warehouse = clean_files.warehouse

    def clean_feed(name: str) -> dict:
        if name == "transactions":
            return _clean_transactions(feeds, clean_files)
        if name in cleaning.LOG_COLUMNS:
            return _clean_event_log(feeds, clean_files, name)
        write_csv(feeds.table(name), clean_files.path(name), gzip=True)
        return {
            "raw_rows": feeds.raw(name).count(),
            "clean_rows": clean_files.raw(name).count(),
            "anomalies": {},
        }

    feed_metrics = run_in_parallel(feeds.spark, CLEAN_FEEDS, clean_feed)
    warehouse.report(
        "cleaning", run_time=started_at, as_of=feeds.as_of, datasets=feed_metrics
    )
    row_counts = [
        (name, metrics["raw_rows"], metrics["clean_rows"])
        for name, metrics in feed_metrics.items()
    ]
    schema = "table_name string, raw_rows bigint, clean_rows bigint"
    return cleaning.cleaning_summary(
        create_small_dataframe(feeds.spark, row_counts, schema)
    )


def _clean_transactions(feeds: CleanedFeeds, clean_files: "CleanFiles") -> dict:
    """Clean and write transactions (the largest feed), counting anomalies in the same pass. Return report metrics."""
    raw_df = _materialize_feed(feeds, "transactions")
    observation = Observation()
    clean_df = cleaning.clean_and_count_transactions(
        raw_df, feeds.categories, feeds.as_of, feeds.day_first, observation
    )
    write_csv(clean_df, clean_files.path("transactions"), gzip=True)
    anomalies = dict(observation.get)
    clean_count = clean_files.raw("transactions").count()
    anomalies["duplicates"] = anomalies.pop("valid_rows") - clean_count
    return {
        "raw_rows": anomalies.pop("raw_rows"),
        "clean_rows": clean_count,
        "anomalies": anomalies,
    }


def _clean_event_log(
    feeds: CleanedFeeds, clean_files: "CleanFiles", log_name: str
) -> dict:
    """Clean and write an event log, and return its report metrics."""
    raw_df = _materialize_feed(feeds, log_name)
    raw_count = raw_df.count()
    write_csv(
        cleaning.clean_stored_log(raw_df, log_name, raw_count),
        clean_files.path(log_name),
        gzip=True,
    )
    anomalies = (
        cleaning.count_offer_view_anomalies(raw_df).first().asDict()
        if log_name == "offer_views"
        else {}
    )
    return {
        "raw_rows": raw_count,
        "clean_rows": clean_files.raw(log_name).count(),
        "anomalies": anomalies,
    }


def _materialize_feed(feeds: CleanedFeeds, name: str) -> DataFrame:
    """Read a raw feed for reuse, materializing CSV input so that it is parsed only once."""
    raw_df = feeds.raw(name)
    return (
        raw_df if is_parquet(feeds.spark, feeds.folder, name) else materialize(raw_df)
    )


@dataclass
class CleanFiles(Inputs):
    """Inputs backed by the cleaning job's output. The category table needs no cleaning and is read from the feeds."""

    feeds: CleanedFeeds
    warehouse: Warehouse

    def path(self, name: str) -> str:
        return self.warehouse.path(f"clean/{name}.csv")

    def raw(self, name: str) -> DataFrame:
        if name in CLEAN_FEEDS:
            return read_csv(
                self.warehouse.spark,
                self.path(name),
                CLEAN_FEEDS[name],
                name in self.feeds.single_line,
            )
        return self.feeds.raw(name)


@dataclass
class ParsedCleanFiles(CleanFiles):
    """``CleanFiles`` for runs that also load the data. Each dataset is materialized on first read to avoid reparsing."""

    _copies: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in CLEAN_FEEDS:
            return super().raw(name)
        if name not in self._copies:
            self._copies[name] = materialize(super().raw(name))
        return self._copies[name]

    def stored(self, name: str) -> DataFrame:
        return self.raw(name)
