"""Tests for partition sizes and the shuffle and write volume of the large jobs."""

import gzip
import json
import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cardpulse.jobs import cleaning, engines
from cardpulse.jobs.cleaning import clean_raw_files
from cardpulse.jobs.increments import incremental_warehouse_load
from cardpulse.jobs.ledger import ledger_merge
from cardpulse.jobs.nightly import consent_scoring_run, nightly_scoring_run
from cardpulse.jobs.transaction_store import TransactionStore
from cardpulse.learning.offers import scored_offers
from cardpulse.operators import dedup, skew
from cardpulse.operators.constraints import enforce_constraints
from cardpulse.plans.inputs import CleanedFeeds, LoadedTables
from cardpulse.plans.scoring import build_engagement_summary
from cardpulse.reports.campaigns import conversion_attribution
from cardpulse.rules import DEFAULT_RULES
from cardpulse.sources.schemas import CLEAN_FEEDS
from cardpulse.sources.scratch import materialize
from cardpulse.sources.warehouse import Warehouse
from tests.builders import AS_OF, make_transaction, days_ago, write_inputs
from tests.support import list_data_files, collect_sorted_rows


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write of full transaction rows."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        if "txn_city" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def written_rows(spark, monkeypatch) -> list[int]:
    """Capture the row count of each Parquet write of full transaction rows."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **kwargs):
        original_parquet(writer, path, **kwargs)
        if "txn_city" in writer._df.columns:
            row_counts.append(spark.read.schema("seq_no bigint").parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return row_counts


def test_purchases_per_task_are_bounded_with_few_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    column_exprs = [
        "id % 50000 AS customer_id",
        "id AS merchant_id",
        "1 AS amount",
        "DATE '2026-06-01' AS txn_date",
    ]

    class SyntheticTables(LoadedTables):
        def raw(self, name):
            return spark.range(1_000_000).selectExpr(
                *column_exprs, "'completed' AS status"
            )

    partition_sizes = [
        n
        for _, n in SyntheticTables(None)
        .purchases()
        .ordinary.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and len(partition_sizes) >= 4
    assert max(partition_sizes) < 1.1 * skew.ROWS_PER_TASK


def test_clean_files_are_gzipped_csv_with_header(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", transactions=[make_transaction(1, i) for i in range(1_000)]
    )
    clean_raw_files(spark, input_dir, str(tmp_path))
    compressed_contents = [
        path.read_bytes()
        for path in list_data_files(tmp_path / "clean/transactions.csv")
    ]
    csv_texts = [gzip.decompress(content).decode() for content in compressed_contents]
    assert all(text.startswith("txn_id,customer_id,") for text in csv_texts)
    assert sum(len(text.splitlines()) - 1 for text in csv_texts) == 1_000
    assert sum(map(len, compressed_contents)) < sum(map(len, csv_texts)) / 3


def test_load_shuffles_only_transactions_that_may_violate_constraints(
    spark, tmp_path, settings, written_plans, written_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    invalid_rows = [
        make_transaction(9, 1, txn_id=500),
        make_transaction(1, 2, merchant_id=9),
        make_transaction(None, 3),
        make_transaction(1, 4, channel="fax"),
    ]
    transactions = [
        *invalid_rows,
        *[make_transaction(1, i) for i in range(5, 1_005)],
        make_transaction(1, 2_000, txn_id=7),
    ]
    feeds = CleanedFeeds(
        spark, write_inputs(tmp_path / "in", transactions=transactions)
    )
    source_warehouse = Warehouse(spark, str(tmp_path / "source"))
    TransactionStore(source_warehouse).overwrite(feeds.table("transactions"))

    input_count, accepted_df, rejected_df = enforce_constraints(
        "transactions", LoadedTables(source_warehouse), parents=feeds
    )
    accepted_df.write.parquet(str(tmp_path / "accepted"))
    _, *writes = zip(written_plans, written_rows, strict=True)
    assert (
        max(count for plan, count in writes if "Exchange hashpartitioning" in plan) < 50
    )
    assert input_count == 1_005 and collect_sorted_rows(accepted_df, "seq_no") == [
        (seq_no,) for seq_no in range(5, 1_005)
    ]
    assert collect_sorted_rows(rejected_df, "seq_no", "reason") == [
        (1, "foreign_key.customer_id"),
        (2, "foreign_key.merchant_id"),
        (3, "not_null.customer_id"),
        (4, "enum.channel"),
        (1_005, "unique.txn_id"),
    ]


def test_initial_load_writes_only_one_intermediate_copy(spark, tmp_path, written_rows):
    input_dir = write_inputs(
        tmp_path / "in", transactions=[make_transaction(1, i) for i in range(100)]
    )
    incremental_warehouse_load(spark, input_dir, str(tmp_path))
    assert [count for count in written_rows if count] == [100, 100]


def test_merge_does_not_shuffle_unchanged_rows_or_rewrite_index_files(
    spark, tmp_path, written_plans
):
    transactions = [
        make_transaction(1, i, txn_date="2026-01-10") for i in range(1, 101)
    ]
    ledger_merge(
        spark,
        write_inputs(tmp_path / "first", transactions=transactions),
        str(tmp_path),
    )
    initial_index_files = list_data_files(tmp_path / "ledger_index")
    # Synthetic update that moves a row to a different month partition.
    lines = [{"line_text": "1,1,1,GROCERIES,7,2026-03-01,Aldport,online,completed"}]
    merged_df = ledger_merge(
        spark, write_inputs(tmp_path / "late", transaction_files=lines), str(tmp_path)
    )
    assert collect_sorted_rows(merged_df.groupBy("txn_month").count()) == [
        (date(2026, 1, 1), 99),
        (date(2026, 3, 1), 1),
    ]
    (staging_plan,) = [plan for plan in written_plans if "LeftAnti" in plan]
    assert not re.search(
        "Exchange hashpartitioning|SortMergeJoin", staging_plan.split("FileScan")[0]
    )
    assert list_data_files(tmp_path / "ledger_index") > initial_index_files


def test_load_does_not_sort_transactions_within_month_partitions(
    spark, tmp_path, written_plans
):
    feeds = CleanedFeeds(
        spark,
        write_inputs(
            tmp_path / "in",
            transactions=[make_transaction(2, 1), make_transaction(1, 2, 40)],
        ),
    )
    store = TransactionStore(Warehouse(spark, str(tmp_path)))
    store.overwrite(feeds.table("transactions"))
    assert not re.search(r"Sort \[txn_month.*customer_id", written_plans[-1])
    assert collect_sorted_rows(store.read(), "customer_id", "txn_month") == [
        (1, date(2026, 4, 1)),
        (2, date(2026, 6, 1)),
    ]


def test_attribution_window_rows_per_task_are_bounded_with_few_shuffle_partitions(
    spark, tmp_path, settings, monkeypatch
):
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    transactions = [
        make_transaction(i % 2_000, 1, i // 2_000, "JEWELRY") for i in range(6_000)
    ]
    input_dir = write_inputs(
        tmp_path,
        transactions=transactions,
        merchant_categories=[
            {"category_name": "JEWELRY", "life_event_tag": "marriage"}
        ],
        offer_conversions=[
            {"customer_id": i, "score_date": days_ago(2)} for i in range(3)
        ],
    )
    attributed_df = conversion_attribution(spark, input_dir)
    plan = attributed_df._jdf.queryExecution().executedPlan().toString()
    window_subplan = plan.partition(" Window ")[2]
    n_partitions = re.search(
        r"Exchange hashpartitioning\(customer_id#\d+L, top_event#\d+, (\d+)\)",
        window_subplan,
    )[1]
    assert int(n_partitions) >= 8
    assert not re.search(r"Exchange.*\n.*partial_sum\(", plan)
    assert collect_sorted_rows(
        attributed_df, "customer_id", "days_to_purchase", "window_spend"
    ) == [(i, 1, 2) for i in range(3)]


def test_nightly_run_parses_each_clean_dataset_once(spark, tmp_path, monkeypatch):
    read_paths = []
    original_read_csv = cleaning.read_csv

    def spy_read_csv(spark, path, *args):
        read_paths.append(path)
        return original_read_csv(spark, path, *args)

    monkeypatch.setattr(cleaning, "read_csv", spy_read_csv)
    input_dir = write_inputs(
        tmp_path / "in",
        transactions=[
            make_transaction(1, 5),
            make_transaction(1, 5),
            make_transaction(9, 7),
        ],
        offer_views=[{}],
    )
    nightly_scoring_run(spark, input_dir, str(tmp_path))
    assert sorted(read_paths) == sorted(
        f"{tmp_path}/clean/{name}.csv" for name in CLEAN_FEEDS
    )
    report = json.loads((tmp_path / "reports/cleaning.json").read_text())
    assert report["datasets"]["transactions"]["clean_rows"] == 2
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read("transactions"), "seq_no"
    ) == [(1,)]


def test_cleaning_shuffles_only_candidate_duplicate_transactions(
    spark, tmp_path, monkeypatch
):
    dedup_input_counts = []
    original_first_per_key = dedup.first_per_key

    def spy_first_per_key(df, keys):
        if "txn_city" in df.columns:
            dedup_input_counts.append(df.count())
        return original_first_per_key(df, keys)

    monkeypatch.setattr("cardpulse.operators.dedup.first_per_key", spy_first_per_key)
    monkeypatch.setattr("cardpulse.operators.cleaning.first_per_key", spy_first_per_key)
    duplicates = [
        make_transaction(1, 1, txn_date="6/5/2026"),
        make_transaction(1, 2, seq_no=2, txn_id=2),
        make_transaction(None, 3),
        make_transaction(None, 3),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        transactions=[*[make_transaction(1, i) for i in range(1, 1_001)], *duplicates],
    )
    clean_raw_files(spark, input_dir, str(tmp_path))
    assert 6 <= sum(dedup_input_counts) < 50
    clean_df = cleaning.CleanFiles(
        CleanedFeeds(spark, input_dir), Warehouse(spark, str(tmp_path))
    ).raw("transactions")
    assert collect_sorted_rows(clean_df, "seq_no") == [
        (seq_no,) for seq_no in [*range(1, 1_001), 1_003]
    ]
    report = json.loads((tmp_path / "reports/cleaning.json").read_text())["datasets"][
        "transactions"
    ]
    assert (
        report["raw_rows"],
        report["clean_rows"],
        report["anomalies"]["duplicates"],
    ) == (1_004, 1_001, 3)


@pytest.mark.parametrize("amount, clean_rows", [(5, 1), (-5, 0)])
def test_consent_run_skips_dedup_window_for_unique_transactions(
    spark, tmp_path, monkeypatch, amount, clean_rows
):
    plans_by_path = {}
    original_write_csv = cleaning.write_csv

    def spy_write_csv(df, path, **kwargs):
        plans_by_path[path] = df._jdf.queryExecution().optimizedPlan()
        original_write_csv(df, path, **kwargs)

    monkeypatch.setattr(cleaning, "write_csv", spy_write_csv)
    consent_scoring_run(
        spark,
        write_inputs(tmp_path / "in", transactions=[make_transaction(1, amount)]),
        str(tmp_path),
    )
    plan = plans_by_path[f"{tmp_path}/clean/transactions.csv"]
    assert (
        plan.nodeName() == "Union" and "Window" not in plan.children().head().toString()
    )
    report = json.loads((tmp_path / "reports/cleaning.json").read_text())["datasets"][
        "transactions"
    ]
    assert (report["raw_rows"], report["clean_rows"]) == (1, clean_rows)
    assert report["anomalies"]["negative_spends"] == 1 - clean_rows


def test_engagement_events_per_task_are_bounded_with_few_shuffle_partitions(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    input_dir = write_inputs(
        tmp_path, campaign_clicks=[{"customer_id": i} for i in range(2_000)]
    )
    summary_df = build_engagement_summary(
        CleanedFeeds(spark, input_dir), [AS_OF, days_ago(-7)], DEFAULT_RULES
    )
    event_counts_df = summary_df.select(
        F.spark_partition_id().alias("task"),
        F.array_max("event_counts").alias("events"),
    )
    events_per_task = event_counts_df.toPandas().groupby("task").events.sum()
    assert events_per_task.sum() == 4_000 and events_per_task.max() < 600


@pytest.mark.parametrize("at_one_merchant", [0, 4_000])
def test_tagged_purchases_per_task_are_bounded_with_few_shuffle_partitions(
    spark, tmp_path, settings, at_one_merchant
):
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    merchant_ids = [*range(1, 2_001), *[1] * at_one_merchant, None, 9_999]
    transactions = [
        make_transaction(i, 1, merchant_id=merchant_id)
        for i, merchant_id in enumerate(merchant_ids)
    ]
    feeds = CleanedFeeds(
        spark, write_inputs(tmp_path, transactions=transactions, merchants=[{}] * 2_000)
    )
    purchases = replace(feeds.purchases(), n_rows=16 * skew.ROWS_PER_TASK)
    tagged_df = feeds.latest_purchases_in(
        feeds.categories.select("category_id"), purchases, "customer_id"
    )
    assert sorted(tagged_df.columns) == ["customer_id", "merchant_id", "txn_date"]
    partition_sizes = [
        n for _, n in tagged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000 + at_one_merchant
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


def test_scored_offers_uses_shuffled_hash_join_instead_of_broadcasting_offers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    input_dir = write_inputs(
        tmp_path,
        transactions=[make_transaction(i, 1) for i in range(6_000)],
        customers=[{}] * 10,
        offer_conversions=[
            {"customer_id": customer_id, "score_date": AS_OF}
            for customer_id in (1, 2, 2, 11)
        ],
    )
    offers_df = scored_offers(CleanedFeeds(spark, input_dir), DEFAULT_RULES)
    plan = offers_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[customer_id#\d+L\]", plan)
    assert not re.search(r"BroadcastHashJoin .*isnull\(score_date", plan)
    assert collect_sorted_rows(offers_df, "customer_id") == [(1,), (2,), (2,)]


def test_cleaning_shuffles_only_candidate_duplicate_events(
    spark, tmp_path, monkeypatch
):
    dedup_input_counts = []
    original_first_per_key = dedup.first_per_key

    def spy_first_per_key(df, keys):
        if "view_id" in df.columns:
            dedup_input_counts.append(df.count())
        return original_first_per_key(df, keys)

    monkeypatch.setattr("cardpulse.operators.dedup.first_per_key", spy_first_per_key)
    monkeypatch.setattr("cardpulse.operators.cleaning.first_per_key", spy_first_per_key)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    duplicates = [
        {"view_id": 1, "was_clicked": "1"},
        {"view_id": 2, "seq_no": 2},
        {"view_id": None},
        {"view_id": None},
    ]
    views = [*[{}] * 999, {"was_clicked": "True"}, *duplicates]
    feeds = CleanedFeeds(spark, write_inputs(tmp_path / "in", offer_views=views))
    clean_raw_files(spark, feeds.folder, str(tmp_path))
    assert 6 <= sum(dedup_input_counts) < 50
    clean_df = cleaning.CleanFiles(feeds, Warehouse(spark, str(tmp_path))).raw(
        "offer_views"
    )
    assert collect_sorted_rows(clean_df, "seq_no", "was_clicked") == [
        *[(seq_no, 0) for seq_no in range(1, 1_000)],
        (1_000, 1),
        (1_003, 0),
    ]
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        feeds.table("offer_views"), *clean_df.columns
    )
    report = json.loads((tmp_path / "reports/cleaning.json").read_text())["datasets"][
        "offer_views"
    ]
    assert (report["raw_rows"], report["clean_rows"]) == (1_004, 1_001)


@pytest.mark.parametrize("n_months", [15, 40])
@pytest.mark.parametrize("is_scratch", [False, True])
def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(
    spark, tmp_path, n_months, is_scratch
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    month_expr = f"add_months(DATE '2023-01-01', id % {n_months}) AS txn_month"
    source_df = session.range(400, numPartitions=1).selectExpr("id", month_expr)

    def write_partitioned():
        if is_scratch:
            return materialize(source_df, partition_by="txn_month")
        return Warehouse(session, str(tmp_path)).publish("ledger", source_df)

    written_df = write_partitioned()
    assert int(session.conf.get(conf_key)) > 24
    assert (
        collect_sorted_rows(written_df) == collect_sorted_rows(source_df)
        and len(written_df.inputFiles()) == n_months
    )
    session.conf.set(conf_key, 0)
    assert (
        collect_sorted_rows(write_partitioned()) == collect_sorted_rows(source_df)
        and session.conf.get(conf_key) == "0"
    )
