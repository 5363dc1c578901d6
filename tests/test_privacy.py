import json
from datetime import datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet
import pytest

from cardpulse.catalog import batch_jobs
from cardpulse.jobs.campaigns import target_leads, update_outcomes
from cardpulse.jobs.dashboards import dashboard_refresh, publish_reports
from cardpulse.jobs.nightly import nightly_scoring_run
from cardpulse.jobs.privacy import (
    PERSONAL_TABLES,
    opt_out_purge,
    opt_out_registry_merge,
)
from cardpulse.jobs.scoring import customer_rfm
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.sources.csv_files import READ_OPTIONS
from cardpulse.sources.warehouse import Warehouse
from cardpulse.streaming.runtime import Live
from tests.builders import AS_OF, NOON, make_transaction, days_ago, write_inputs
from tests.support import list_data_files, collect_sorted_rows, run_checks_concurrently

SIGN_UP = datetime(2020, 1, 1)


def test_registry_keeps_latest_entry_and_upserts_newer_versions(spark, tmp_path):
    customers = [
        {"opted_out": 1},
        {"opted_out": 1},
        {"opted_out": 1, "created_at": None},
    ]
    requests = [
        {"customer_id": 1, "opted_out_at": SIGN_UP, "reinstated_at": NOON},
        {"customer_id": 2, "opted_out_at": datetime(2019, 1, 1), "reinstated_at": NOON},
        {"customer_id": 4},
        {"customer_id": 4},
        {"customer_id": None},
        {"customer_id": 5, "opted_out_at": None},
    ]

    def run_merge(name: str, request_batch: list[dict]) -> list[tuple]:
        inputs = write_inputs(
            tmp_path / name, customers=customers, opt_out_requests=request_batch
        )
        return collect_sorted_rows(
            opt_out_registry_merge(spark, inputs, str(tmp_path)),
            "customer_id",
            "opt_out_id",
            "is_blocked",
        )

    expected = [(1, 1, False), (2, None, True), (3, None, True), (4, 4, True)]
    assert run_merge("first", requests) == run_merge("again", requests) == expected
    quarantine = spark.read.parquet(str(tmp_path / "quarantine/opt_out_requests"))
    assert collect_sorted_rows(quarantine, "opt_out_id", "reason") == [
        (5, "missing_customer"),
        (6, "missing_time"),
    ]
    reinstatement = {
        "opt_out_id": 4,
        "customer_id": 4,
        "reinstated_at": NOON,
        "seq_no": 99,
    }
    assert run_merge("later", [reinstatement]) == [*expected[:3], (4, 4, False)]


def test_purge_deletes_blocked_and_retains_reinstated_customers(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        customers=[{}, {}],
        transactions=[make_transaction(1, 5), make_transaction(2, 6)],
        offer_conversions=[
            {"customer_id": 1},
            {"customer_id": 1, "score_date": NOON.date()},
            {"customer_id": 2},
        ],
        opt_out_requests=[
            {"customer_id": 1},
            {"customer_id": 2, "reinstated_at": NOON},
        ],
    )
    counts_by_table = {
        name: counts
        for name, *counts in opt_out_purge(spark, inputs, str(tmp_path)).collect()
    }
    assert counts_by_table == {
        name: [3, 2, 1, 1] if name == "offer_conversions" else [2, 1, 1, 1]
        for name in PERSONAL_TABLES
    }
    for name in PERSONAL_TABLES:
        assert collect_sorted_rows(
            Warehouse(spark, str(tmp_path)).read(name), "customer_id"
        ) == [(2,)]
    assert set(
        collect_sorted_rows(
            opt_out_purge(spark, inputs, str(tmp_path)).drop("table_name")
        )
    ) == {(1, 0, 1, 0)}


def test_purge_cascades_to_derived_tables_exported_leads_and_live_tables(
    spark, tmp_path
):
    transactions = [
        make_transaction(customer, 9, 1, "UNIVERSITY_FEES") for customer in (1, 2)
    ]
    customers = [{}, {"city": ' "Old", Town\nEast '}]
    inputs = write_inputs(
        tmp_path / "in",
        customers=customers,
        transactions=transactions,
        opt_out_requests=[{}],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    target_leads(spark, inputs, warehouse.folder)
    alerts = Live(
        "unused", CleanedFeeds(spark, inputs), warehouse, buckets=2
    ).customer_table("life_event_alerts")
    customer_ids_df = spark.range(1, 3).toDF("customer_id")
    alerts.replace(alerts.affected_by(customer_ids_df), customer_ids_df)

    assert collect_sorted_rows(
        opt_out_purge(spark, inputs, warehouse.folder), "table_name"
    ) == sorted(zip(PERSONAL_TABLES))
    report = json.loads((tmp_path / "reports/opt_out_purge.json").read_text())
    for name in ("target_leads", "live/life_event_alerts", f"leads/{AS_OF}"):
        assert report[name] == {
            "rows_before": 2,
            "rows_deleted": 1,
            "rows_after": 1,
            "customers_deleted": 1,
        }
    exported_df = spark.read.options(**READ_OPTIONS).csv(
        warehouse.path(f"leads/{AS_OF}")
    )
    assert collect_sorted_rows(exported_df, "customer_id", "city", "lead_rank") == [
        ("2", customers[1]["city"], "2")
    ]

    alerts.replace(alerts.affected_by(customer_ids_df), customer_ids_df)
    assert collect_sorted_rows(alerts.table.read(), "customer_id") == [(2,)]


def read_customer_ids(files: set[Path]) -> set[int]:
    tables = [
        (pyarrow.csv.read_csv if path.suffix == ".csv" else pyarrow.parquet.read_table)(
            path
        )
        for path in files
    ]
    return {
        row["customer_id"]
        for table in tables
        for row in table.to_pylist()
        if "customer_id" in row
    }


@pytest.fixture(scope="module")
def one_blocked(tmp_path_factory) -> str:
    """Write inputs for two customers who qualify for offers: the first opted out and the second reinstated."""
    categories = {1: "WEDDING_VENUES", 2: "UNIVERSITY_FEES"}
    return write_inputs(
        tmp_path_factory.mktemp("blocked"),
        customers=[{}, {}],
        transactions=[
            make_transaction(customer, 90_000, days, categories[customer])
            for customer in categories
            for days in (1, 70)
        ],
        offer_views=[{"customer_id": customer} for customer in categories],
        offer_conversions=[
            {"customer_id": customer, "score_date": days_ago(100)}
            for customer in categories
        ],
        opt_out_requests=[
            {"customer_id": 1},
            {"customer_id": 2, "reinstated_at": NOON},
        ],
    )


@pytest.fixture(scope="module")
def written_for(request, spark, one_blocked, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(name: str) -> set[int]:
        folder = output_root / name
        opt_out_registry_merge(spark, one_blocked, str(folder))
        registry_files = list_data_files(folder)
        batch_jobs()[name](spark, one_blocked, str(folder))
        assert registry_files < list_data_files(folder)
        return read_customer_ids(list_data_files(folder) - registry_files)

    return run_checks_concurrently(request, run_job)


def test_republishing_after_opt_out_removes_customer_from_outputs(
    spark, one_blocked, tmp_path
):
    def publish() -> list[tuple]:
        for job in (target_leads, dashboard_refresh, customer_rfm):
            job(spark, one_blocked, str(tmp_path))
        publish_reports(spark, str(tmp_path), AS_OF)
        return collect_sorted_rows(
            update_outcomes(spark, str(tmp_path), AS_OF), "customer_id"
        )

    outputs = [
        tmp_path / name for name in ("leads", "dashboards", "customer_rfm", "published")
    ]
    nightly_scoring_run(spark, one_blocked, str(tmp_path))
    assert publish() == [(1,), (2,)]
    assert all(
        read_customer_ids(list_data_files(folder)) == {1, 2} for folder in outputs
    )
    opt_out_registry_merge(spark, one_blocked, str(tmp_path))
    assert publish() == [(2,)]
    assert all(read_customer_ids(list_data_files(folder)) == {2} for folder in outputs)
