"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import cardpulse
from cardpulse.llm import ragged
from cardpulse.llm.expressions import null_to_empty, unique_column_name, expand_struct
from cardpulse.sources.files import write_bytes
from cardpulse.sources.scratch import new_scratch_folder

#: Bytes of text processed per chunk. The intermediate arrays are roughly 20x this size.
PIECE_BYTES = 1 << 19

#: Spark's default Arrow batch limit is 64 MB, and an executor holds several copies of a batch per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_prepared_app_ids: set[str] = set()


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless the user has configured it, and distribute this package to the executors."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Zip and distribute this package so that Python workers can import it without having it installed.

    If the package is not a directory, it was submitted as a ``--py-files`` archive and the workers already have it.
    """
    sc = spark.sparkContext
    package_dir = Path(cardpulse.__file__).parent
    zip_buffer = io.BytesIO()
    if sc.applicationId in _prepared_app_ids or not package_dir.is_dir():
        return
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_folder(spark, 'library')}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _prepared_app_ids.add(sc.applicationId)


def pieces(values: pa.Array, chunk_bytes: int = PIECE_BYTES) -> list[slice]:
    """Return slices that split a string, binary or list array into chunks. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if values.type.num_fields
        else pc.binary_length(values)
    )
    return list(
        ragged.slice_by_weight(lengths.fill_null(0).to_numpy() + 64, chunk_bytes)
    )


def group_batches_by_size[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Batch], target_bytes: int
) -> Iterator[list[Batch]]:
    """Yield consecutive batches in groups of about ``target_bytes``, for operations that benefit from larger inputs."""
    group = []
    for batch in batches:
        group.append(batch)
        if sum(buffered.nbytes for buffered in group) + batch.nbytes > target_bytes:
            yield group
            group = []
    if group:
        yield group


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as Arrow's string functions require."""
    return F.make_valid_utf8(null_to_empty(text))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(function, columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    columns: str,
) -> DataFrame:
    """Apply ``function`` to each group as a single Arrow table. The grouping keys must bound the group size."""
    _prepare_session(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: function(group), columns)


def with_computed(
    rows: DataFrame,
    input_col: Column | str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    columns: str,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to ``input_col`` in an Arrow UDF and add the results, using the DDL schema ``columns``.

    Existing columns with the same names are replaced. Only ``input_col`` is serialized to Python. The UDF is marked
    nondeterministic so that Spark does not evaluate it again for a filter on its result.
    """
    _prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    def compute_chunk(values: pa.Array) -> pa.Array:
        results = [
            result if isinstance(result, pa.Array) else pa.array(result)
            for result in compute(values)
        ]
        typed_arrays = [
            result.cast(field.type)
            for result, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in map(
            pa.concat_arrays, group_batches_by_size(batches, chunk_bytes)
        ):
            yield from (
                compute_chunk(values[chunk]) for chunk in pieces(values, chunk_bytes)
            )

    return expand_struct(
        rows, F.arrow_udf(compute_batches, schema).asNondeterministic()(input_col)
    )


def where_computed(
    rows: DataFrame,
    input_col: Column | str,
    predicate: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Filter rows with a vectorized ``predicate`` on ``input_col``, leaving the columns unchanged."""
    flag = unique_column_name(rows, "keep")
    return (
        with_computed(
            rows, input_col, lambda values: [predicate(values)], f"{flag} boolean"
        )
        .where(F.col(flag))
        .drop(flag)
    )
