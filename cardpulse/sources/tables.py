"""Crash-safe Parquet tables that support full overwrite, partition overwrite and upsert.

Spark cannot overwrite files it is reading, and a multi-partition overwrite is not atomic. A change that
depends on existing rows is therefore written to a staging directory and recorded in a metadata file before
the table is modified. If the job fails after that, readers use the staged rows and the next write
completes the change. A full overwrite is not staged: it is marked as in progress, and reads fail until it
succeeds. Each table supports a single writer at a time.
"""

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cardpulse.sources import files
from cardpulse.sources.scratch import enable_concurrent_writers, materialize

_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


class IncompleteTableError(RuntimeError):
    """Raised when reading a table whose latest full overwrite has not completed."""


@dataclass
class Table:
    """A Parquet table, optionally partitioned by one non-null date or integer column.

    Rows are cast to ``schema`` by column name. If no schema is given, it is taken from the first write and
    saved for later readers. A ``compact`` table is written with Zstandard instead of the session's codec.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: str | None = None
    compact: bool = False

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    def exists(self) -> bool:
        return self._has_data() or any(
            self._read_note(key) for key in ("change", "rebuilding")
        )

    def partitions(self) -> list[str]:
        """Return the partition values as strings, including those of a pending change."""
        prefix = f"{self.partition_by}="
        change = self._read_note("change") or {}
        names = files.list_names(self.spark, self.path)
        existing = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return sorted(existing.union(change.get("partitions") or []))

    def read(self) -> DataFrame:
        """Read the table. Return an empty DataFrame if the schema is known but nothing has been written."""
        change = self._read_note("change")
        if change is None:
            return self._scan()
        staged_df = self._staged_rows(change)
        if self.partition_by is None:
            return staged_df
        return staged_df.unionByName(
            self._scan().filter(~self._in_partitions(change["partitions"]))
        )

    def read_partition(self, value) -> DataFrame:
        return self.read_partitions([value])

    def read_partitions(self, values: Iterable) -> DataFrame:
        return self.read().filter(self._in_partitions([str(value) for value in values]))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self.finish_change()
        df = self._bind(df)
        self._write_note("rebuilding", True)
        self._write(df)
        self._write_note("rebuilding", False)

    def needs_seed(self) -> bool:
        """Return whether the table is missing or its initial load was interrupted."""
        return bool(self._read_note("seeding")) or not self.exists()

    def seed(self, build_seed_df: Callable[[], DataFrame]) -> None:
        """Load the initial rows, unless the table is already populated."""
        if self.needs_seed():
            self._write_note("seeding", True)
            self.overwrite(build_seed_df())
            self._write_note("seeding", False)

    def replace_partitions(self, df: DataFrame, values: Iterable) -> None:
        """Overwrite exactly the partitions in ``values``, clearing any that have no rows in ``df``."""
        self.finish_change()
        self._write_partitions(df, [str(value) for value in values])

    def rewrite_partitions(
        self, df: DataFrame, values: Iterable, gather: bool = True
    ) -> None:
        """Like :meth:`replace_partitions`, but staged as a single change, so ``df`` may read from this table.

        ``gather`` rebalances by the partition column first. Disable it if ``df`` still has its on-disk partitioning.
        """
        self.finish_change()
        self._rewrite(df, [str(value) for value in values], gather)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing ones. A failure can leave a partial append.

        Files are staged and then moved in, so that leftovers from a killed write are not committed by the next one.
        """
        self.finish_change()
        with files.staging_folder(self.spark, self._staging) as staging_dir:
            self._writer(df).mode("append").parquet(
                staging_dir, partitionBy=self.partition_by
            )
            if not self.spark.read.schema(self.schema).parquet(staging_dir).isEmpty():
                self._write_note("schema", self.schema.jsonValue())
                files.move_data_files(self.spark, staging_dir, self.path)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], partitions: Iterable | None = None
    ) -> None:
        """Replace existing rows that match ``df`` on ``keys`` and insert the rest.

        If the affected partitions are known, pass ``partitions`` to skip the scan that finds them.
        """
        if partitions is not None and not self._has_any(
            partitions := [str(value) for value in partitions]
        ):
            self.replace_partitions(df, partitions)
        else:
            df = materialize(df)
            self.merge(remove=df.select(*keys), insert=df, partitions=partitions)

    def merge(
        self,
        remove: DataFrame,
        insert: DataFrame | None = None,
        partitions: Iterable | None = None,
    ) -> None:
        """Delete rows that match ``remove`` on all of its columns and add ``insert``, as a single change.

        Only the affected partitions are rewritten.
        """
        self.finish_change()
        insert = self._scan().limit(0) if insert is None else self._bind(insert)
        existing_df = self._scan()
        self._write_note("schema", self.schema.jsonValue())
        if self.partition_by is not None:
            if partitions is None:
                affected_df = _filter_by_keys(
                    existing_df, remove, "left_semi"
                ).unionByName(insert)
                partitions = [
                    value
                    for (value,) in affected_df.select(self.partition_by)
                    .distinct()
                    .collect()
                ]
            partitions = [str(value) for value in partitions]
            if not partitions:
                return
            existing_df = existing_df.filter(self._in_partitions(partitions))
        self._rewrite(
            _filter_by_keys(existing_df, remove, "left_anti").unionByName(insert),
            partitions,
        )

    def finish_change(self) -> None:
        """Apply any staged change left by an interrupted write. Called at the start of every write."""
        if change := self._read_note("change"):
            self._apply(change)

    def _rewrite(
        self, df: DataFrame, partitions: list[str] | None, gather: bool = True
    ) -> None:
        if gather and self.partition_by is not None:
            df = df.hint("rebalance", self.partition_by)
        with files.staging_folder(self.spark, self._staging) as staging_dir:
            self._writer(df).mode("append").parquet(staging_dir)
            self._write_note("schema", self.schema.jsonValue())
            change = {"rows": posixpath.basename(staging_dir), "partitions": partitions}
            self._write_note("change", change)
            self._apply(change)

    def _apply(self, change: dict) -> None:
        if self.partition_by is None:
            self._write(self._staged_rows(change))
        else:
            self._write_partitions(self._staged_rows(change), change["partitions"])
        self._write_note("change", None)

    def _staged_rows(self, change: dict) -> DataFrame:
        return self.spark.read.schema(self._known_schema()).parquet(
            f"{self._staging}/{change['rows']}"
        )

    def _write(self, df: DataFrame, overwrite_mode: str = "static") -> None:
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
        self._write_note("schema", self.schema.jsonValue())
        writer.parquet(self.path, partitionBy=self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by is not None:
            enable_concurrent_writers(df.sparkSession)
        return self._bind(df).write.options(
            **(_COMPRESSION_OPTIONS if self.compact else {})
        )

    def _write_partitions(self, df: DataFrame, values: list[str]) -> None:
        partition_dirs = [
            f"{self.path}/{self.partition_by}={value}" for value in values
        ]
        files_before = [
            files.list_names(self.spark, partition_dir)
            for partition_dir in partition_dirs
        ]
        self._write(df.filter(self._in_partitions(values)), "dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale data explicitly.
        for partition_dir, names in zip(partition_dirs, files_before, strict=True):
            if files.list_names(self.spark, partition_dir) == names:
                self._no_rows().drop(self.partition_by).write.mode("overwrite").parquet(
                    partition_dir
                )

    def _scan(self) -> DataFrame:
        if self._read_note("rebuilding"):
            raise IncompleteTableError(
                f"the latest rebuild of {self.path} has not finished; run its job again"
            )
        schema = self._known_schema()
        if not self._has_data():
            return self._no_rows()
        return (
            self.spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)
        )

    def _known_schema(self) -> StructType:
        if self.schema is None:
            saved = self._read_note("schema")
            self.schema = (
                StructType.fromJson(saved)
                if saved
                else self.spark.read.parquet(self.path).schema
            )
        return self.schema

    def _bind(self, df: DataFrame) -> DataFrame:
        self.schema = self.schema or df.schema
        return df.selectExpr(
            *[_cast(f"`{field.name}`", field) for field in self.schema]
        )

    def _no_rows(self) -> DataFrame:
        return (
            self.spark.range(0)
            .selectExpr(*[_cast("NULL", field) for field in self.schema])
            .limit(0)
        )

    def _has_data(self) -> bool:
        return any(
            not name.startswith(("_", "."))
            for name in files.list_names(self.spark, self.path)
        )

    def _has_any(self, values: list[str]) -> bool:
        self.finish_change()
        return not set(values).isdisjoint(self.partitions())

    def _in_partitions(self, values: list[str]) -> Column:
        return F.col(self.partition_by).cast("string").isin(values)

    @property
    def _staging(self) -> str:
        return posixpath.join(
            posixpath.dirname(self.path.rstrip("/")), "_staging", self.name
        )

    def _write_note(self, key: str, value: Any) -> None:
        files.write_text(self.spark, f"{self._staging}/{key}.json", json.dumps(value))

    def _read_note(self, key: str) -> Any:
        path = f"{self._staging}/{key}.json"
        try:
            return (
                json.loads(files.read_text(self.spark, path))
                if files.exists(self.spark, path)
                else None
            )
        except json.JSONDecodeError:
            # Metadata is only written while the table is consistent, so a partially written file is safe to ignore.
            return None


def _cast(expr: str, field: StructField) -> str:
    return f"cast({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys_df``."""
    aliased_df = keys_df.toDF(*[f"wanted_{name}" for name in keys_df.columns])
    return df.join(
        aliased_df,
        [F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in keys_df.columns],
        how,
    )
