"""Jobs that propagate late-arriving and corrected transactions to stored scores and persist them across nightly runs."""

import hashlib
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.numbers import MONEY, money_sum
from cardpulse.jobs.engines import Engines
from cardpulse.jobs.loading import load_tables, loaded_warehouse
from cardpulse.jobs.nightly import nightly_scoring_run
from cardpulse.jobs.transaction_store import TransactionStore
from cardpulse.operators import constraints, ledger
from cardpulse.operators.purchases import GRAIN
from cardpulse.plans.inputs import CleanedFeeds, LoadedTables
from cardpulse.plans.stored import StoredResults
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.feeds import read_feed
from cardpulse.sources.scratch import discards_scratch, materialize
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse

_AUDIT_COLUMNS = {
    "segment": "rfm_segment",
    "event": "top_event",
    "index": "priority_index",
    "tier": "action_tier",
}


@discards_scratch
def apply_corrections(
    spark: SparkSession,
    warehouse_dir: str,
    data_dir: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Permanently merge a directory's ``transaction_files`` into the loaded transactions and rescore a stored date.

    Accepted changes are persisted and reapplied on top of the raw feeds by every later load. All customers are reranked,
    so results can change even for those with no corrections. Files can be applied in any order.

    Returns the delivery's partition of ``correction_audit``: each customer's priority before and after the delivery was
    first applied to this date. An interrupted delivery can be retried, and reapplying a completed one is a no-op.
    """
    warehouse = loaded_warehouse(spark, warehouse_dir)
    lines = read_feed(spark, data_dir, "transaction_files")
    audit = _AuditPartition(
        warehouse.table("correction_audit"), _compute_delivery_id(lines, as_of)
    )
    if not audit.is_complete():
        audit.open(StoredResults(warehouse, as_of).priority)
        TransactionStore(warehouse).correct(
            ledger.get_latest_changes(_validate_changes(lines, warehouse, as_of))
        )
        Engines(warehouse, as_of, rules).run_all()
        audit.close(StoredResults(warehouse, as_of).priority)
    return audit.rows.select(
        "customer_id",
        *[f"{prefix}_{name}" for name in _AUDIT_COLUMNS for prefix in ("old", "new")],
    )


@discards_scratch
def correction_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load and score the feeds, apply the delivered corrections and return each priority before and after."""
    warehouse = Warehouse(spark, output_dir)
    load_tables(CleanedFeeds(spark, data_dir, as_of), warehouse)
    Engines(warehouse, as_of, rules).run_all()
    return apply_corrections(spark, warehouse.folder, data_dir, as_of, rules)


def nightly_correction_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay two nightly runs, applying the same corrections twice in between, and reconcile results per customer.

    The second run reloads the uncorrected feeds. Its transaction totals and priorities are joined to the
    correction audit for the first run's date.
    """
    warehouse = Warehouse(spark, output_dir)
    nightly_scoring_run(spark, data_dir, warehouse.folder, as_of, rules)
    apply_corrections(spark, warehouse.folder, data_dir, as_of, rules)
    audit_df = apply_corrections(spark, warehouse.folder, data_dir, as_of, rules)
    next_run_df = nightly_scoring_run(
        spark, data_dir, warehouse.folder, as_of + timedelta(1), rules
    )

    totals_df = (
        warehouse.read("transactions")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.count("line_id").alias("corrected_count"),
            money_sum().alias("total_amount"),
        )
    )
    return (
        next_run_df.join(totals_df, "customer_id", "left")
        .join(audit_df, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(txn_count, 0) AS txn_count",
            "coalesce(corrected_count, 0) AS corrected_count",
            f"cast(coalesce(total_amount, 0) AS {MONEY}) AS total_amount",
            "old_index",
            "new_index",
            *_AUDIT_COLUMNS.values(),
        )
    )


@dataclass(frozen=True)
class _AuditPartition:
    """One delivery's partition of the audit table. The before and after snapshots are each written once, atomically."""

    table: Table
    delivery_id: int

    @property
    def rows(self) -> DataFrame:
        return self.table.read_partition(self.delivery_id)

    def is_open(self) -> bool:
        return str(self.delivery_id) in self.table.partitions()

    def is_complete(self) -> bool:
        self.table.finish_change()
        return self.is_open() and not self.rows.filter("is_complete").isEmpty()

    def open(self, priority_df: DataFrame) -> None:
        """Snapshot the pre-correction priorities, unless a previous attempt already did."""
        if not self.is_open():
            self._write(
                _select_audit_columns(priority_df, "old").join(
                    _select_audit_columns(priority_df.limit(0), "new"), GRAIN, "left"
                ),
                is_complete=False,
            )

    def close(self, priority_df: DataFrame) -> None:
        before_df = self.rows.select(
            *GRAIN, *[f"old_{name}" for name in _AUDIT_COLUMNS]
        )
        self._write(
            before_df.join(_select_audit_columns(priority_df, "new"), GRAIN, "right"),
            is_complete=True,
        )

    def _write(self, audit_df: DataFrame, is_complete: bool) -> None:
        metadata_columns = {
            "is_complete": F.lit(is_complete),
            "delivery_id": F.lit(self.delivery_id).cast("bigint"),
        }
        self.table.rewrite_partitions(
            audit_df.withColumns(metadata_columns), [self.delivery_id]
        )


def _select_audit_columns(priority_df: DataFrame, prefix: str) -> DataFrame:
    return priority_df.selectExpr(
        *GRAIN,
        *[f"{column} AS {prefix}_{name}" for name, column in _AUDIT_COLUMNS.items()],
    )


def _compute_delivery_id(lines: DataFrame, as_of: date) -> int:
    """Hash the score date and the delivered lines into an ID that is independent of file location and row order."""
    count, checksum = lines.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(28,0)))"
    ).first()
    return int(
        hashlib.sha256(f"{as_of} {count} {checksum}".encode()).hexdigest()[:15], 16
    )


def _validate_changes(lines: DataFrame, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the changes that pass load validation, and quarantine malformed lines and constraint violations."""
    loaded_tables = LoadedTables(warehouse)
    parsed_df = materialize(ledger.parse_lines(lines))
    valid_df = ledger.filter_valid_changes(parsed_df, loaded_tables.categories, as_of)
    checked_df = materialize(
        constraints.with_reject_reason(
            "transactions", valid_df, loaded_tables, row_id="line_id"
        )
    )
    malformed_df = ledger.filter_rejected_lines(parsed_df).withColumnRenamed(
        "reject_reason", "reason"
    )
    rejected_df = malformed_df.unionByName(
        checked_df.filter("reason IS NOT NULL").select(*malformed_df.columns)
    )
    warehouse.table("quarantine/transaction_changes").merge(
        remove=parsed_df.select("line_id"), insert=rejected_df
    )
    return checked_df.filter("reason IS NULL")
