"""Incremental loading of raw feed batches into the warehouse, at a cost that scales with the batch size.

Existing rows are only looked up by key, pruned to the months or id range of the batch. New rows are appended as new
files. Each step writes only the missing rows, and a row that moves between a table and its quarantine is written to
the target before it is deleted from the source, so rerunning an interrupted batch completes it.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.jobs.loading import LOAD_WAVES
from cardpulse.jobs.parallel import run_in_parallel
from cardpulse.jobs.transaction_store import get_load_target
from cardpulse.operators.cleaning import (
    PURCHASE_KEY,
    clean_transactions,
    get_future_dated_transactions,
)
from cardpulse.operators.consent import opt_out_registry
from cardpulse.operators.constraints import CONSTRAINTS, judge
from cardpulse.operators.dedup import first_per_key
from cardpulse.operators.membership import KeySet
from cardpulse.operators.skew import lookup_join
from cardpulse.plans.inputs import CleanedFeeds, LoadedTables
from cardpulse.rules import DEFAULT_AS_OF
from cardpulse.sources.feeds import has_feed
from cardpulse.sources.schemas import CLEAN_FEEDS, RAW_FEEDS
from cardpulse.sources.scratch import (
    discards_scratch,
    materialize,
    create_small_dataframe,
)
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse


@discards_scratch
def incremental_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    day_first: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load one batch of raw feeds into the warehouse and release quarantined facts whose parent rows it contains.

    If each feed arrives in ``seq_no`` order, the resulting tables and quarantines match a full load of all rows
    received so far. For out-of-order duplicates, the first row received is kept. A batch may omit feeds, only the
    first batch requires ``merchant_categories``, and loading a batch is idempotent. Transactions dated after
    ``as_of`` are held in ``deferred_transactions`` until a run's ``as_of`` reaches their date.

    Returns one row per feed with the raw rows received, the current loaded and quarantined row counts, the rows
    released from quarantine, and the sum of the loaded ``seq_no`` as a control total.
    """
    batch = _IncrementalFeeds(
        spark, data_dir, as_of, day_first=day_first, single_line=single_line
    )
    if not any(has_feed(spark, data_dir, name) for name in RAW_FEEDS):
        raise FileNotFoundError(f"{data_dir} holds none of the raw feeds")
    warehouse = Warehouse(spark, output_dir)
    warehouse.table("merchant_categories").seed(
        lambda: batch.raw("merchant_categories")
    )
    batch.categories = LoadedTables(warehouse).categories

    def load_feed(name: str) -> tuple:
        loader = _IncrementalLoader(warehouse, name)
        if name == "transactions":
            released_rows = _load_new_transactions(
                loader, batch, warehouse.table("deferred_transactions")
            )
        else:
            released_rows = loader.add(batch.table(name))
        loaded_rows, rejected_rows, seq_total = loader.totals()
        return (
            name,
            batch.raw(name).count(),
            loaded_rows,
            rejected_rows,
            released_rows,
            seq_total,
        )

    waves = [[name for name in wave if name in RAW_FEEDS] for wave in LOAD_WAVES]
    counts = [
        row
        for wave in waves
        for row in run_in_parallel(spark, wave, load_feed).values()
    ]
    registry = warehouse.table("opt_out_registry")
    registry.append(
        opt_out_registry(warehouse.read("customers")).join(
            registry.read(), "customer_id", "left_anti"
        )
    )

    schema = "table_name string, received_rows bigint, loaded_rows bigint, rejected_rows bigint, released_rows bigint"
    summary_df = create_small_dataframe(
        spark, counts, f"{schema}, seq_total decimal(38,0)"
    )
    warehouse.report("incremental_load", delivery=data_dir, tables=summary_df)
    return summary_df


class _IncrementalFeeds(CleanedFeeds):
    """The feeds of one batch, where a missing feed is treated as empty."""

    def raw(self, name: str) -> DataFrame:
        if name in RAW_FEEDS and not has_feed(self.spark, self.folder, name):
            return create_small_dataframe(self.spark, [], RAW_FEEDS[name].toDDL())
        return super().raw(name)


class _IncrementalLoader:
    """Loader for one table and its quarantine, which together hold each cleaned row exactly once."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._name = name
        self._columns = CLEAN_FEEDS[name].names
        self._parents = LoadedTables(warehouse)
        self._table = get_load_target(warehouse, name)
        self._quarantine = warehouse.table(f"quarantine/{name}")
        self._id = self._columns[0]

    def add(self, cleaned_df: DataFrame) -> int:
        """Validate new rows and resolved orphans, load or quarantine each, and return the released row count."""
        self._table.finish_change()
        self._quarantine.finish_change()
        resolved_df = materialize(self._with_parent_arrived())
        retry_df = first_per_key(resolved_df.select(self._columns), ["seq_no"])
        candidates_df = materialize(self._unseen(cleaned_df).unionByName(retry_df))
        if candidates_df.isEmpty():
            return 0
        _, valid_df, rejected_df = judge(self._name, candidates_df, self._parents)

        # The earliest valid row per id is kept, so a row released from quarantine can replace a loaded row.
        existing_df = _filter_by_keys(
            self._table.read(), valid_df, [self._id]
        ).selectExpr(self._id, "seq_no AS holder")
        existing_df = materialize(existing_df)
        existing_ids = KeySet(existing_df.select(self._id))
        conflicts_df = materialize(
            existing_ids.matching(valid_df).join(existing_df, self._id)
        )
        duplicates_df, replaced_df = conflicts_df.filter(
            "holder < seq_no"
        ), conflicts_df.filter("holder > seq_no")
        if has_replacements := not replaced_df.isEmpty():
            replaced_df = materialize(
                _filter_by_keys(self._table.read(), replaced_df, [self._id])
            )
            duplicates_df = duplicates_df.unionByName(
                replaced_df, allowMissingColumns=True
            )

        self._set_aside(
            rejected_df.unionByName(
                duplicates_df.selectExpr(
                    *self._columns, f"'unique.{self._id}' AS reason"
                )
            )
        )
        if has_replacements:
            months = [
                month
                for (month,) in replaced_df.select("txn_month").distinct().collect()
            ]
            self._table.merge(remove=replaced_df.select("seq_no"), partitions=months)
        validated_df = existing_ids.others(valid_df).unionByName(
            conflicts_df, allowMissingColumns=True
        )
        accepted_df = validated_df.filter("holder IS NULL OR holder >= seq_no")
        self._table.append(
            accepted_df.filter("NOT holder <=> seq_no").select(self._columns)
        )
        if resolved_df.isEmpty():
            return 0
        self._quarantine.merge(remove=resolved_df.select("seq_no", "reason"))
        return accepted_df.join(resolved_df, "seq_no", "left_semi").count()

    def totals(self) -> tuple:
        """Return the table row count, the quarantine row count and the sum of the table's ``seq_no``."""
        stats = (
            self._table.read()
            .selectExpr("count(*)", "coalesce(sum(cast(seq_no AS decimal(28,0))), 0)")
            .first()
        )
        return stats[0], self._quarantine.read().count(), stats[1]

    def _unseen(self, cleaned_df: DataFrame) -> DataFrame:
        """Deduplicate against the loaded and quarantined rows, using the same key as the cleaning step."""
        dedup_keys = PURCHASE_KEY if self._name == "transactions" else [self._id]
        stored_dfs = [self._table.read(), self._quarantine.read()]
        if not any(df.inputFiles() for df in stored_dfs):
            return cleaned_df
        cleaned_df = materialize(cleaned_df)
        loaded_df, quarantined_df = (
            df.select(*dedup_keys)
            for df in _filter_tables_by_keys(stored_dfs, cleaned_df, dedup_keys)
        )
        return lookup_join(
            cleaned_df, loaded_df.union(quarantined_df), dedup_keys, "left_anti"
        )

    def _with_parent_arrived(self) -> DataFrame:
        """Return the quarantined rows whose missing parent row has since been loaded."""
        quarantined_df = self._quarantine.read()

        def find_resolved_orphans(foreign_key: str, parent: str) -> DataFrame:
            orphans_df = quarantined_df.filter(
                F.col("reason") == f"foreign_key.{foreign_key}"
            )
            return lookup_join(
                orphans_df,
                self._parents.table(parent).select(foreign_key),
                [foreign_key],
                "left_semi",
            )

        parents = CONSTRAINTS[self._name].parents
        return reduce(
            DataFrame.union,
            map(find_resolved_orphans, parents, parents.values()),
            quarantined_df.limit(0),
        )

    def _set_aside(self, rejected_df: DataFrame) -> None:
        existing_df = _filter_by_keys(self._quarantine.read(), rejected_df, ["seq_no"])
        self._quarantine.append(
            rejected_df.join(existing_df, ["seq_no", "reason"], "left_anti").hint(
                "rebalance", "reason"
            )
        )


def _load_new_transactions(
    loader: _IncrementalLoader, batch: CleanedFeeds, deferred: Table
) -> int:
    """Defer the batch's future-dated transactions, and load the rest along with deferred ones that are now due."""
    raw_df = batch.raw("transactions")
    as_of = batch.as_of
    deferred.append(
        get_future_dated_transactions(raw_df, as_of, batch.day_first).join(
            deferred.read(), "seq_no", "left_anti"
        )
    )
    due_df = (
        deferred.read().filter(F.col("parsed_date") <= as_of).select(raw_df.columns)
    )
    released_rows = loader.add(
        clean_transactions(
            raw_df.union(due_df), batch.categories, as_of, batch.day_first
        )
    )
    if not due_df.isEmpty():
        deferred.merge(remove=due_df.select("seq_no"))
    return released_rows


def _filter_by_keys(
    stored_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match ``lookup_df`` on ``keys`` (null-safe). The last key must be a date or an id.

    That column is used to prune month partitions and skip out-of-range row groups. Few remaining rows are shuffled.
    """
    return (
        _filter_tables_by_keys([stored_df], lookup_df, keys)[0]
        if stored_df.inputFiles()
        else stored_df
    )


def _filter_tables_by_keys(
    stored_dfs: Sequence[DataFrame], lookup_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Filter several tables as in :func:`_filter_by_keys`, reusing one key set."""
    range_key = keys[-1]
    prune_by_month = keys[-1] == "txn_date"
    months = (
        "collect_set(string(trunc(txn_date, 'month')))" if prune_by_month else "NULL"
    )
    row_count, months, *bounds = lookup_df.selectExpr(
        "count(*)", months, f"string(min({range_key}))", f"string(max({range_key}))"
    ).first()
    in_range = F.col(range_key).between(
        *[F.lit(bound).cast(lookup_df.schema[range_key].dataType) for bound in bounds]
    )
    key_set = KeySet(lookup_df.select(*keys), row_count)

    def prune(df: DataFrame) -> DataFrame:
        can_prune_months = prune_by_month and "txn_month" in df.columns
        return df.filter(
            in_range
            & (
                F.col("txn_month").cast("string").isin(months)
                if can_prune_months
                else True
            )
        )

    return [key_set.matching(prune(df)) for df in stored_dfs]
