"""Transaction storage that applies accepted corrections on top of loaded rows, so a load never reverts them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.jobs.ledger import merge_changes
from cardpulse.operators.ledger import with_month
from cardpulse.operators.membership import KeySet
from cardpulse.sources.scratch import materialize
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse


class TransactionStore:
    """Three tables exposed to load jobs as a single table of uncorrected rows.

    Other consumers read ``transactions``, where a corrected row has the ``line_id`` of its change.
    ``transaction_changes`` holds the latest change per id, and ``superseded_transactions`` holds the loaded rows
    that those changes replace.
    """

    def __init__(self, warehouse: Warehouse):
        names = ("transactions", "transaction_changes", "superseded_transactions")
        self._current, self._changes, self._superseded = map(warehouse.table, names)

    def read(self) -> DataFrame:
        """Return the rows as originally loaded, without corrections."""
        return (
            self._current.read()
            .filter("line_id IS NULL")
            .unionByName(self._superseded.read())
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the loaded rows. Corrections are included in the same write, so they are never missing."""
        df = _to_storage_schema(df)
        if self._changes.exists():
            corrected_ids = self._corrected_ids()
            self._superseded.overwrite(corrected_ids.matching(df))
            df = corrected_ids.others(df).unionByName(self._changes.read())
        self._current.overwrite(df)

    def append(self, df: DataFrame) -> None:
        """Append loaded rows. Rows that already have a correction go directly to the superseded table."""
        df = _to_storage_schema(df)
        if self._changes.exists():
            corrected_ids = self._corrected_ids()
            self._superseded.append(corrected_ids.matching(df))
            df = corrected_ids.others(df)
        # Rebalance subsequent appends to avoid accumulating small files. The first is written like a full load.
        self._current.append(
            df.hint("rebalance", "txn_month") if self._current.exists() else df
        )

    def merge(self, remove: DataFrame, partitions: Iterable | None = None) -> None:
        """Delete the loaded rows that match ``remove`` on its columns."""
        for table in filter(Table.exists, (self._superseded, self._current)):
            table.merge(remove, partitions=partitions)

    def finish_change(self) -> None:
        for table in (self._superseded, self._current):
            table.finish_change()

    def correct(self, changes_df: DataFrame) -> None:
        """Record and apply one change per id, unless a newer one exists. Rerun to recover from an interruption."""
        changes_df = materialize(changes_df)
        merge_changes(self._changes, changes_df)
        affected_df = KeySet(changes_df.select("txn_id")).matching(self._current.read())
        self._superseded.append(
            affected_df.filter("line_id IS NULL").join(
                self._superseded.read(), "txn_id", "left_anti"
            )
        )
        merge_changes(self._current, changes_df)

    def _corrected_ids(self) -> KeySet:
        return KeySet(self._changes.read().select("txn_id"))


def get_load_target(warehouse: Warehouse, name: str) -> Table | TransactionStore:
    """Return the target to which a load writes a table's accepted rows."""
    return (
        TransactionStore(warehouse) if name == "transactions" else warehouse.table(name)
    )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    return with_month(df).withColumn("line_id", F.lit(None).cast("bigint"))
