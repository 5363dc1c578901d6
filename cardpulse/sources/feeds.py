"""Read feeds from the input directory, which holds one Parquet or CSV dataset per feed."""

import csv

from pyspark.sql import DataFrame, SparkSession

from cardpulse.sources import files
from cardpulse.sources.csv_files import read_csv
from cardpulse.sources.schemas import INPUTS, RAW_FEEDS, TEXT, schema

_IDS_PER_TASK = 2**33


def dataset_name(feed: str) -> str:
    return f"{feed}_raw" if feed in RAW_FEEDS else feed


def has_feed(spark: SparkSession, data_dir: str, feed: str) -> bool:
    return any(
        files.exists(spark, f"{data_dir}/{dataset_name(feed)}.{extension}")
        for extension in ("parquet", "csv")
    )


def is_parquet(spark: SparkSession, data_dir: str, feed: str) -> bool:
    return files.exists(spark, f"{data_dir}/{dataset_name(feed)}.parquet")


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, single_line: bool = False
) -> DataFrame:
    """Read ``<dataset>.parquet`` with the feed's declared schema, falling back to ``<dataset>.csv``."""
    base_path = f"{data_dir}/{dataset_name(feed)}"
    if is_parquet(spark, data_dir, feed):
        return spark.read.schema(INPUTS[feed]).parquet(f"{base_path}.parquet")
    if not files.exists(spark, f"{base_path}.csv"):
        raise FileNotFoundError(
            f"neither {base_path}.parquet nor {base_path}.csv exists"
        )
    if files.is_file(spark, f"{base_path}.csv"):
        return _read_single_export(spark, f"{base_path}.csv", feed, single_line)
    return read_csv(spark, f"{base_path}.csv", INPUTS[feed], single_line)


def _read_single_export(
    spark: SparkSession, path: str, feed: str, single_line: bool
) -> DataFrame:
    """Read a single CSV file whose columns may be in any order.

    A missing ``seq_no`` column defaults to the file block's byte offset plus the row's index within the
    block. A block has fewer rows than bytes, so this increases monotonically through the file. For
    transactions, a missing ``created_at`` column defaults to the file's modification time.
    """
    column_types = {field.name: field.dataType for field in INPUTS[feed]}
    default_exprs = {
        "seq_no": f"_metadata.file_block_start + monotonically_increasing_id() % {_IDS_PER_TASK}"
    }
    if feed == "transactions":
        default_exprs["created_at"] = (
            "cast(_metadata.file_modification_time AS timestamp_ntz)"
        )

    header = next(csv.reader([files.read_first_line(spark, path)]))
    if missing_columns := column_types.keys() - {*header, *default_exprs}:
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    df = read_csv(
        spark,
        path,
        schema(**{name: column_types.get(name, TEXT) for name in header}),
        single_line,
    )
    return df.selectExpr(
        *[
            name if name in header else f"{default_exprs[name]} AS {name}"
            for name in column_types
        ]
    )
