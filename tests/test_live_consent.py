"""Tests that live tables stay in sync with the opt-out registry, even for customers with no new events."""

import pytest

from cardpulse.jobs.privacy import opt_out_registry_merge
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse
from cardpulse.streaming import engagement, transactions
from cardpulse.streaming.runtime import Live
from tests.builders import NOON, make_arrow_table, make_transaction, write_inputs
from tests.support import (
    Stopped,
    list_data_files,
    collect_sorted_rows,
    run_checks_concurrently,
    stop,
)
from tests.test_streaming import write_inbox_file

ROWS = {
    "transactions": [
        make_transaction(customer, 9, 1, "UNIVERSITY_FEES") for customer in (1, 2)
    ],
    "offer_conversions": [
        {"customer_id": 1},
        {"customer_id": 1, "top_event": "new_child"},
        {"customer_id": 2},
    ],
    "campaign_clicks": [{"customer_id": 1}],
    "email_opens": [{"customer_id": 2}],
}
JOBS = {
    "life_event_alerts": (transactions.life_event_alerts, ["transactions"]),
    "spend_velocity": (transactions.spend_velocity, ["transactions"]),
    "conversion_tracking": (
        transactions.conversion_tracking,
        ["transactions", "offer_conversions"],
    ),
    "engagement_multiplier": (
        engagement.engagement_multiplier,
        ["campaign_clicks", "email_opens"],
    ),
}
OPT_OUT = {"opt_out_id": 1}
REINSTATEMENT = {"opt_out_id": 1, "reinstated_at": NOON}


def make_live_context(spark, folder, feeds, **options) -> Live:
    for feed in feeds:
        write_inbox_file(folder / "inbox", feed, make_arrow_table(feed, ROWS[feed]), 0)
    static_feeds = CleanedFeeds(
        spark, write_inputs(folder / "static", customers=[{}, {}])
    )
    return Live(
        str(folder / "inbox"),
        static_feeds,
        Warehouse(spark, str(folder)),
        buckets=2,
        **options,
    )


def merge_requests(spark, folder, *requests: dict) -> None:
    """Merge opt-out requests for the first customer into the registry."""
    inputs = write_inputs(
        folder / f"requests-{len(requests)}", opt_out_requests=list(requests)
    )
    opt_out_registry_merge(spark, inputs, str(folder))


@pytest.fixture(scope="module")
def histories(request, spark, tmp_path_factory):
    """Snapshot each job's rows before an opt-out, after it and after reinstatement.

    Each result also holds the customer_id column index and whether a rerun leaves the data files unchanged.
    """
    folders = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def collect_snapshots(name: str):
        (job, feeds), folder, session = JOBS[name], folders[name], spark.newSession()
        context = make_live_context(session, folder, feeds)
        snapshots = [collect_sorted_rows(job(context).result())]
        for requests in ([OPT_OUT], [OPT_OUT, REINSTATEMENT]):
            merge_requests(session, folder, *requests)
            snapshots.append(collect_sorted_rows(job(context).result()))
        files_before_rerun = list_data_files(folder / "live")
        customer_id_index = job(context).result().columns.index("customer_id")
        return (
            *snapshots,
            customer_id_index,
            list_data_files(folder / "live") == files_before_rerun,
        )

    return run_checks_concurrently(request, collect_snapshots)


@pytest.mark.parametrize("name", JOBS)
def test_restart_without_new_files_removes_blocked_and_restores_reinstated_customers(
    histories, name
):
    initial, after_opt_out, after_reinstatement, customer_id_index, is_idempotent = (
        histories[name].result()
    )
    assert {row[customer_id_index] for row in initial} == {1, 2}
    assert after_opt_out == [row for row in initial if row[customer_id_index] == 2]
    assert after_reinstatement == initial and is_idempotent


def test_unrelated_micro_batch_applies_opt_out_and_interrupted_reinstatement_resumes(
    spark, tmp_path, monkeypatch
):
    running_job = transactions.spend_velocity(
        make_live_context(
            spark, tmp_path, ["transactions"], interval="200 milliseconds"
        )
    )
    try:
        running_job.query.processAllAvailable()
        merge_requests(spark, tmp_path, OPT_OUT)
        # Stage the file and rename it atomically so the running job never reads a partial file.
        write_inbox_file(
            tmp_path / "outbox",
            "transactions",
            make_arrow_table("transactions", [make_transaction(2, 5)], 3),
            1,
        )
        (tmp_path / "outbox/transactions_raw/1.parquet").rename(
            tmp_path / "inbox/transactions_raw/1.parquet"
        )
        running_job.query.processAllAvailable()
    finally:
        running_job.query.stop()
    assert collect_sorted_rows(running_job.read(), "customer_id") == [(2,)]

    merge_requests(spark, tmp_path, OPT_OUT, REINSTATEMENT)
    context = make_live_context(spark, tmp_path, [])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "merge", stop)
        transactions.spend_velocity(context)
    assert collect_sorted_rows(
        transactions.spend_velocity(context).result(), "customer_id"
    ) == [(1,), (2,)]
