"""Tests for jobs and reports that use warehouse tables written by earlier runs."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from cardpulse.jobs.corrections import apply_corrections
from cardpulse.jobs.engines import Engines, run_engine
from cardpulse.jobs.nightly import nightly_scoring_run
from cardpulse.jobs.privacy import PERSONAL_TABLES, opt_out_registry_merge
from cardpulse.plans.stored import NotScoredError
from cardpulse.reports.stored import REPORTS, stored_report
from cardpulse.sources.warehouse import Warehouse
from tests.builders import AS_OF, NOON, make_transaction, days_ago, write_inputs
from tests.support import Stopped, list_data_files, collect_sorted_rows, stop


def make_fee_transaction(customer_id: int, days: int = 1, **overrides) -> dict:
    """Build a university fee transaction that qualifies the customer for an offer."""
    return make_transaction(
        customer_id, 10 * customer_id, days, "UNIVERSITY_FEES", **overrides
    )


def read_personal_tables(spark, warehouse_dir) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(Warehouse(spark, str(warehouse_dir)).read(name))
        for name in PERSONAL_TABLES
    }


def test_rerun_on_changed_input_matches_fresh_run(spark, tmp_path):
    original_input_dir = write_inputs(
        tmp_path / "first",
        customers=[{}] * 3,
        transactions=[
            make_fee_transaction(1),
            make_fee_transaction(2),
            make_fee_transaction(3),
        ],
    )
    invalid_transaction = make_fee_transaction(1, channel="by pigeon")
    changed_input_dir = write_inputs(
        tmp_path / "changed",
        customers=[{}, {"opted_out": 1}, {}],
        transactions=[
            invalid_transaction,
            make_fee_transaction(2),
            make_fee_transaction(3),
        ],
    )
    nightly_scoring_run(spark, original_input_dir, str(tmp_path / "used"))
    rerun_df = nightly_scoring_run(spark, changed_input_dir, str(tmp_path / "used"))
    assert collect_sorted_rows(
        rerun_df.filter("customer_id < 3"),
        "customer_id",
        "rfm_segment",
        "priority_index",
    ) == [(1, None, 9)]
    nightly_scoring_run(spark, changed_input_dir, str(tmp_path / "fresh"))
    assert read_personal_tables(spark, tmp_path / "used") == read_personal_tables(
        spark, tmp_path / "fresh"
    )


def test_only_eligible_customers_are_scored_or_ranked_after_opt_out_merge(
    spark, tmp_path
):
    customers = [{}, {}, {"opted_out": 1}, {}, {}]
    requests = [
        {"customer_id": 1},
        *[
            {"customer_id": customer_id, "reinstated_at": NOON}
            for customer_id in (2, 3)
        ],
    ]
    purchases = [make_fee_transaction(customer_id) for customer_id in range(1, 6)]
    input_dir = write_inputs(
        tmp_path / "in",
        customers=customers,
        transactions=purchases,
        opt_out_requests=requests,
    )
    opt_out_registry_merge(spark, input_dir, str(tmp_path))
    nightly_scoring_run(spark, input_dir, str(tmp_path))

    warehouse = Warehouse(spark, str(tmp_path))
    for name in PERSONAL_TABLES:
        assert collect_sorted_rows(warehouse.read(name), "customer_id") == [
            (2,),
            (4,),
            (5,),
        ]
    cohorts = collect_sorted_rows(
        warehouse.read("customer_features"), "customer_id", "spend_cohort"
    )
    assert cohorts == [(2, "LOW"), (4, "MEDIUM"), (5, "HIGH")]
    assert collect_sorted_rows(
        warehouse.read("opt_out_status").filter("is_blocked"), "customer_id"
    ) == [(1,)]


def test_out_of_order_corrections_update_scores_and_preserve_other_partitions(
    spark, tmp_path
):
    purchases = [make_fee_transaction(1), make_transaction(2, 5, txn_date="2026-01-10")]
    nightly_scoring_run(
        spark,
        write_inputs(tmp_path / "in", customers=[{}, {}], transactions=purchases),
        str(tmp_path),
    )
    january_files = list_data_files(tmp_path / "transactions/txn_month=2026-01-01")

    def apply_correction_batch(batch_name: str, lines: dict[int, str]):
        records = [
            {"line_id": line_id, "line_text": text} for line_id, text in lines.items()
        ]
        return apply_corrections(
            spark,
            str(tmp_path),
            write_inputs(tmp_path / batch_name, transaction_files=records),
            AS_OF,
        )

    # Synthetic correction lines; the last two are deliberately invalid.
    newer_lines = {
        20: "1,1,1,UNIVERSITY_FEES,10,2026-06-04,,online,reversed",
        21: "7,2,1,UNIVERSITY_FEES,10,2026-05-01,,online,completed",
        22: "7,99,1,GROCERIES,10,2026-05-01,,online,completed",
        23: "7,2,1",
    }
    event_changes = collect_sorted_rows(
        apply_correction_batch("newer", newer_lines),
        "customer_id",
        "old_event",
        "new_event",
    )
    assert event_changes == [
        (1, "higher_education", None),
        (2, None, "higher_education"),
    ]
    corrected_tables = read_personal_tables(spark, tmp_path)
    apply_correction_batch(
        "older", {10: "1,1,1,UNIVERSITY_FEES,10,2026-06-04,,online,completed"}
    )
    assert read_personal_tables(spark, tmp_path) == corrected_tables and [
        row[0] for row in corrected_tables["customer_rfm"]
    ] == [2]
    assert (
        list_data_files(tmp_path / "transactions/txn_month=2026-01-01") == january_files
    )
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine/transaction_changes"))
    assert collect_sorted_rows(rejected_df, "line_id", "reason") == [
        (22, "foreign_key.customer_id"),
        (23, "malformed"),
    ]


def test_corrections_and_audit_survive_failure_replay_and_reload(
    spark, tmp_path, monkeypatch
):
    # Synthetic correction lines: a reversal and a late-arriving purchase.
    lines = [
        "1,1,1,UNIVERSITY_FEES,10,2026-06-04,,online,reversed",
        "7,2,1,GROCERIES,3,2026-05-01,,online,completed",
    ]
    corrections_dir = write_inputs(
        tmp_path / "late", transaction_files=[{"line_text": text} for text in lines]
    )
    input_dir = write_inputs(
        tmp_path / "in",
        customers=[{}, {}],
        transactions=[make_fee_transaction(1), make_fee_transaction(2)],
    )
    warehouse_dir = str(tmp_path)
    nightly_scoring_run(spark, input_dir, warehouse_dir)
    original_run_all = Engines.run_all
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            Engines, "run_all", lambda engines: stop(original_run_all(engines))
        )
        apply_corrections(spark, warehouse_dir, corrections_dir, AS_OF)

    audit_rows = collect_sorted_rows(
        apply_corrections(spark, warehouse_dir, corrections_dir, AS_OF)
    )
    assert [row[3:5] for row in audit_rows] == [
        ("higher_education", None),
        ("higher_education", "higher_education"),
    ]
    assert collect_sorted_rows(
        nightly_scoring_run(spark, input_dir, warehouse_dir), "top_event"
    ) == [(None,), ("higher_education",)]
    stored_rows = collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read("transactions"),
        "txn_id",
        "status",
        "line_id",
    )
    assert stored_rows == [
        (1, "reversed", 1),
        (2, "completed", None),
        (7, "completed", 2),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read("superseded_transactions"),
        "txn_id",
        "status",
    ) == [(1, "completed")]
    load_counts = json.loads((tmp_path / "reports/load.json").read_text())["tables"]
    assert {
        "table_name": "transactions",
        "offered_rows": 2,
        "loaded_rows": 2,
        "rejected_rows": 0,
    } in load_counts
    files_before = list_data_files(tmp_path)
    assert (
        collect_sorted_rows(
            apply_corrections(spark, warehouse_dir, corrections_dir, AS_OF)
        )
        == audit_rows
        and list_data_files(tmp_path) == files_before
    )


def test_reports_read_only_stored_results_and_reflect_updates(spark, tmp_path):
    warehouse_dir = str(tmp_path / "out")
    input_dir = write_inputs(
        tmp_path / "in",
        customers=[{}, {}],
        transactions=[make_fee_transaction(1), make_fee_transaction(2)],
    )
    nightly_scoring_run(spark, input_dir, warehouse_dir)
    for name in REPORTS:
        scanned_paths = " ".join(
            stored_report(spark, warehouse_dir, name, AS_OF).inputFiles()
        )
        assert not any(
            f"/{table}" in scanned_paths
            for table in ("in/", "transactions", "email_opens", "campaign_clicks")
        )

    def get_ranked_leads() -> list[tuple]:
        return collect_sorted_rows(
            stored_report(spark, warehouse_dir, "target_leads", AS_OF),
            "lead_rank",
            "customer_id",
        )

    assert get_ranked_leads() == [(1, 1), (2, 2)]
    scores_table = Warehouse(spark, warehouse_dir).table("customer_scores")
    key_columns = ["customer_id", "score_date"]
    scores_table.upsert(
        scores_table.read().withColumn("score_date", F.lit(days_ago(7))), key_columns
    )
    scores_table.upsert(
        scores_table.read_partition(AS_OF)
        .filter("customer_id = 2")
        .withColumn("opportunity_score", F.lit(99)),
        key_columns,
    )
    assert get_ranked_leads() == [(1, 2), (2, 1)]
    run_engine(spark, warehouse_dir, "customer_features", days_ago(1))
    evidence_df = stored_report(spark, warehouse_dir, "customer_evidence", AS_OF)
    assert collect_sorted_rows(evidence_df, "customer_id", "spend_cohort") == [
        (1, "LOW"),
        (2, "MEDIUM"),
    ]
    with pytest.raises(NotScoredError, match="2026-06-04"):
        stored_report(spark, warehouse_dir, "target_leads", days_ago(1))
