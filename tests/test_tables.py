"""Tests for table write operations and recovery from interrupted writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cardpulse.sources import scratch
from cardpulse.sources.scratch import materialize, scratch_scope, create_small_dataframe
from cardpulse.sources.tables import IncompleteTableError, Table
from tests.support import Stopped, list_data_files, collect_sorted_rows, stop

MAY, JUNE = date(2026, 5, 5), date(2026, 6, 5)
INITIAL_ROWS = [(1, MAY, "old"), (1, JUNE, "old"), (2, JUNE, "old")]
BATCH_ROWS = [(2, JUNE, None), (3, JUNE, "new")]
UPSERTED_ROWS = [*INITIAL_ROWS[:2], *BATCH_ROWS]


@pytest.fixture
def frame(spark):
    return lambda rows: create_small_dataframe(
        spark, rows, "id bigint, day date, note string"
    )


@pytest.fixture(params=["day", None])
def table(request, spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "scores"), partition_by=request.param)
    table.overwrite(frame(INITIAL_ROWS))
    return table


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, partition_by=table.partition_by)


def read_table_rows(table: Table) -> list[tuple]:
    return collect_sorted_rows(reopen_table(table).read(), "id", "day", "note")


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, frame, tmp_path):
    for _ in range(2):
        table.upsert(frame(BATCH_ROWS).select("note", "day", "id"), ["id", "day"])
        assert read_table_rows(table) == UPSERTED_ROWS
    assert not list_data_files(tmp_path / "_staging")


def test_append_adds_files_and_preserves_existing_files(table, frame, tmp_path):
    files_before = list_data_files(tmp_path)
    table.append(frame([]))
    assert list_data_files(tmp_path) == files_before
    table.append(table.read().filter("id = 2").withColumn("id", F.lit(9)))
    assert (
        read_table_rows(table) == [*INITIAL_ROWS, (9, JUNE, "old")]
        and list_data_files(tmp_path / "scores") > files_before
    )


def test_upsert_recovers_from_partial_write_without_data_loss(
    table, frame, monkeypatch
):
    original_write = Table._write

    def write_partially_and_fail(self, df, *args):
        original_write(self, df.filter("id = 3"), *args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_write", write_partially_and_fail)
        table.upsert(frame(BATCH_ROWS), ["id", "day"])
    assert read_table_rows(table) == UPSERTED_ROWS

    reopen_table(table).upsert(frame([(4, JUNE, "later")]), ["id", "day"])
    assert collect_sorted_rows(
        table.spark.read.parquet(table.path), "id", "day", "note"
    ) == [*UPSERTED_ROWS, (4, JUNE, "later")]


def test_failed_merge_leaves_table_unchanged(table, frame):
    failing_df = (
        frame(BATCH_ROWS)
        .repartition(2)
        .selectExpr("id", "day", "string(raise_error('made-up failure')) AS note")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(remove=frame(BATCH_ROWS).select("id"), insert=failing_df)
    assert read_table_rows(table) == INITIAL_ROWS


def test_failed_overwrite_marks_table_incomplete_until_rebuilt(table, frame):
    failing_df = (
        frame(BATCH_ROWS)
        .repartition(2)
        .selectExpr("id", "day", "string(raise_error('made-up failure')) AS note")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(failing_df)
    with pytest.raises(IncompleteTableError):
        read_table_rows(table)
    with pytest.raises(IncompleteTableError):
        table.upsert(frame(BATCH_ROWS), ["id", "day"])
    table.overwrite(frame(BATCH_ROWS))
    assert read_table_rows(table) == BATCH_ROWS


def test_merge_can_delete_all_rows(table, frame):
    table.merge(remove=frame(INITIAL_ROWS).select("id"))
    assert read_table_rows(table) == []


@pytest.mark.parametrize("table", ["day"], indirect=True)
def test_replace_partitions_overwrites_only_target_and_clears_it_on_empty_input(
    table, frame, tmp_path
):
    may_files = list_data_files(tmp_path / "scores/day=2026-05-05")
    table.replace_partitions(frame([*BATCH_ROWS, (9, MAY, "stray")]), [JUNE])
    assert read_table_rows(table) == [INITIAL_ROWS[0], *BATCH_ROWS]
    table.replace_partitions(frame([]), [JUNE])
    assert read_table_rows(table) == [INITIAL_ROWS[0]]
    assert list_data_files(tmp_path / "scores/day=2026-05-05") == may_files


def test_seed_reruns_only_if_interrupted(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "seeded"))

    def write_partially_and_fail():
        table.overwrite(frame(INITIAL_ROWS[:1]))
        stop()

    with pytest.raises(Stopped):
        table.seed(write_partially_and_fail)
    table.seed(lambda: frame(INITIAL_ROWS))
    table.seed(stop)
    assert read_table_rows(table) == INITIAL_ROWS


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*scoped_files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
