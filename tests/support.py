"""Test helpers for comparing results and simulating job interruptions."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_arguments, **_options):
    raise Stopped


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def run_checks_concurrently(
    request, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` concurrently on the ``name`` parameter of each selected test that uses the requesting fixture.

    Query planning dominates the runtime on small tables, so this is much faster than running sequentially.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists match, ignoring row order.

    Floats are compared to nine significant digits; all other values must match exactly.
    """
    actual, expected = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _rows_match(actual_row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            round(value, 7) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
