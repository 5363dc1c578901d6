"""Directory and small-file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a text file, stripping any byte order mark."""
    fs, hadoop_path = _resolve_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return (reader.readLine() or "").removeprefix("\ufeff")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move part files from ``source`` to ``target``, preserving the partition directory layout."""
    fs, target_path = _resolve_path(spark, target)
    for name in list_names(spark, source):
        if name.startswith("part-"):
            fs.mkdirs(target_path)
            if not fs.rename(
                *(
                    _resolve_path(spark, f"{parent}/{name}")[1]
                    for parent in (source, target)
                )
            ):
                raise OSError(f"{source}/{name} could not be moved to {target}")
        elif "=" in name:
            move_data_files(spark, f"{source}/{name}", f"{target}/{name}")


def unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary output path that is deleted when the application exits."""
    temp_dir = unique_path(parent, "rows")
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_path(spark, temp_dir)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory that is deleted on success and kept for recovery on failure."""
    staging_dir = unique_path(parent, "rows")
    fs, hadoop_path = _resolve_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)
