"""Read and write UTF-8 CSV with a header, preserving commas, quotes, newlines and surrounding whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory. Empty fields are null; a header mismatch or malformed value fails the job.

    Values may span lines, so each file is read by one task. Set ``single_line`` when there are no
    multiline values, so that Spark can split large files.
    """
    return (
        spark.read.schema(schema)
        .options(**{**READ_OPTIONS, "multiLine": not single_line})
        .csv(path)
    )


def write_csv(
    rows: DataFrame, path: str, folder_per: str | None = None, gzip: bool = False
) -> None:
    """Overwrite the dataset at ``path``, optionally partitioned by the ``folder_per`` column or gzip-compressed."""
    options = {**WRITE_OPTIONS, **_GZIP} if gzip else WRITE_OPTIONS
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    (writer.partitionBy(folder_per) if folder_per else writer).csv(path)
