"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardpulse.sources.files import session_folder, staging_folder, unique_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Covers two years of monthly partitions plus boundary partitions. Beyond that, a task sorts its remaining rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 26


def is_single_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a single-process session may go without."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return f"{checkpoint_dir.rstrip('/')}/cardpulse-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardpulse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return unique_path(get_shared_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data that :func:`materialize` writes within the block, once the block succeeds."""
    with staging_folder(spark, get_shared_folder(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def discards_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job in its own :func:`scratch_scope`. Its result must read from persisted tables, not scratch data."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write to several partition directories concurrently, keeping any user-configured limit.

    Without this, a task first sorts all its rows by partition and spills if they exceed its memory. The setting is
    never restored, because another thread may have planned a write without the sort that depends on it.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, using the ``spark`` session if given.

    Unlike caching, this truncates the lineage. Unlike ``checkpoint``, it allows column pruning
    and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    spark = spark or rows.sparkSession
    if partition_by is not None:
        enable_concurrent_writers(rows.sparkSession)
    with _scratch_path(spark) as path:
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of ``compute`` as :func:`materialize` does, then delete its intermediate scratch data."""
    with _scratch_path(spark) as path, scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def _scratch_path(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a unique path that is cleaned up with the current scope, or at application exit if there is none."""
    if scope_dir := _scope.get():
        return nullcontext(unique_path(scope_dir, "rows"))
    return session_folder(spark, get_shared_folder(spark))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a DDL schema and a few driver-side rows, such as counts or model parameters."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
