"""Tests that streaming tables match the batch results across restarts and replayed micro-batches."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardpulse import cli
from cardpulse.operators import funnel
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.sources.feeds import dataset_name
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse
from cardpulse.sql_definitions import build_runnable_sql
from cardpulse.streaming import engagement, transactions
from cardpulse.streaming.incremental import JOURNAL_SLOTS
from cardpulse.streaming.runtime import Live
from tests.builders import (
    AS_OF,
    make_arrow_table,
    make_transaction,
    days_ago,
    write_inputs,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    stop,
)

JOBS = [
    (transactions.clean_transactions, ["transactions"], "FROM clean_transactions"),
    (transactions.ledger_merge, ["transaction_files"], "FROM ledger_merge"),
    (
        transactions.spend_velocity,
        ["transactions"],
        "SELECT * EXCLUDE score_date FROM customer_velocity",
    ),
    (
        transactions.conversion_tracking,
        ["transactions", "offer_conversions"],
        "FROM conversion_attribution",
    ),
    (transactions.life_event_alerts, ["transactions"], "FROM qualified_events"),
    (
        engagement.engagement_multiplier,
        ["campaign_clicks", "email_opens"],
        "SELECT m.*, coalesce(channel_multiplier, 1) AS channel_multiplier"
        " FROM engagement_multiplier m LEFT JOIN channel_diversity USING (customer_id)",
    ),
]


class StoppingLive(Live):
    """Fails after a micro-batch is written but before it is committed, so the next run replays it."""

    def start(self, rows, table, on_batch, on_later_date, **kwargs):
        return super().start(
            rows,
            table,
            lambda *batch_args: stop(on_batch(*batch_args)),
            on_later_date,
            **kwargs,
        )


class StoppingOnLaterDate(Live):
    """Fails after the table advances to a later score date but before the new date is recorded."""

    def start(self, rows, table, on_batch, on_later_date, **kwargs):
        return super().start(
            rows, table, on_batch, lambda: stop(on_later_date()), **kwargs
        )


def write_inbox_file(inbox, feed: str, rows, file_index: int) -> None:
    (inbox / dataset_name(feed)).mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, inbox / dataset_name(feed) / f"{file_index}.parquet")


def run_in_batches(spark, data_dir, tmp_path, job, feeds):
    """Run the job in two uneven batches, with correction files newest first, failing once in the second batch."""
    context_args = (
        str(tmp_path / "inbox"),
        CleanedFeeds(spark, data_dir),
        Warehouse(spark, str(tmp_path)),
    )
    for batch_index in range(2):
        for feed_index, feed in enumerate(feeds):
            rows = pq.read_table(f"{data_dir}/{dataset_name(feed)}.parquet")
            rows = rows.sort_by(
                "seq_no"
                if "seq_no" in rows.column_names
                else [(rows.column_names[0], "descending")]
            )
            split_index = len(rows) * (3 - 2 * feed_index) // 4
            write_inbox_file(
                tmp_path / "inbox",
                feed,
                rows[split_index:] if batch_index else rows[:split_index],
                batch_index,
            )
        if batch_index:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(StoppingLive(*context_args, buckets=3)).result()
        result_df = job(Live(*context_args, buckets=3)).result()
    return result_df


@pytest.mark.parametrize(
    ("job", "feeds", "sql"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_streaming_table_matches_batch_result(
    spark, odd_data, tmp_path, job, feeds, sql
):
    assert_matches_sql(
        run_in_batches(spark, odd_data, tmp_path, job, feeds),
        build_runnable_sql(sql),
        odd_data,
    )


@pytest.mark.parametrize(
    ("job", "feeds", "sql"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_advancing_score_date_matches_batch_result_without_new_files(
    spark, odd_data, tmp_path, job, feeds, sql
):
    for feed in feeds:
        write_inbox_file(
            tmp_path / "inbox",
            feed,
            pq.read_table(f"{odd_data}/{dataset_name(feed)}.parquet"),
            0,
        )
    context = Live(
        str(tmp_path / "inbox"),
        CleanedFeeds(spark, odd_data),
        Warehouse(spark, str(tmp_path)),
        buckets=3,
    )
    earlier_rows = collect_sorted_rows(
        job(
            replace(context, static=CleanedFeeds(spark, odd_data, days_ago(100)))
        ).result()
    )
    result_df = job(context).result()
    assert collect_sorted_rows(result_df) != earlier_rows
    assert_matches_sql(result_df, build_runnable_sql(sql), odd_data)


def job_context_factory(spark, tmp_path, **feeds):
    """Return a factory that builds a job context for a given score date, along with the inbox path."""
    input_dir = write_inputs(tmp_path / "in", **feeds)
    inbox = tmp_path / "inbox"

    def make_context(score_date, context_cls=Live) -> Live:
        return context_cls(
            str(inbox),
            CleanedFeeds(spark, input_dir, score_date),
            Warehouse(spark, str(tmp_path)),
            buckets=2,
        )

    return make_context, inbox


def test_rejects_earlier_score_date_even_after_failure(spark, tmp_path):
    make_context, inbox = job_context_factory(spark, tmp_path)
    write_inbox_file(
        inbox,
        "transactions",
        make_arrow_table(
            "transactions", [make_transaction(1, 10, 2), make_transaction(1, 5)]
        ),
        0,
    )
    assert collect_sorted_rows(
        transactions.spend_velocity(make_context(days_ago(1))).result(), "current_spend"
    ) == [(10,)]
    with pytest.raises(Stopped):
        transactions.spend_velocity(make_context(AS_OF, StoppingOnLaterDate))
    with pytest.raises(ValueError, match="new output folder"):
        transactions.spend_velocity(make_context(days_ago(1)))
    # The first row duplicates a purchase ingested under the earlier score date.
    write_inbox_file(
        inbox,
        "transactions",
        make_arrow_table(
            "transactions", [make_transaction(1, 5), make_transaction(1, 1)], 10
        ),
        1,
    )
    assert collect_sorted_rows(
        transactions.spend_velocity(make_context(AS_OF)).result(), "current_spend"
    ) == [(16,)]

    transactions.clean_transactions(make_context(AS_OF)).result()
    with pytest.raises(ValueError, match="new output folder"):
        transactions.clean_transactions(make_context(days_ago(1)))


def test_future_dated_rows_are_released_exactly_once_despite_failures_and_duplicates(
    spark, tmp_path, monkeypatch
):
    make_context, inbox = job_context_factory(spark, tmp_path)
    first_batch = [
        make_transaction(1, 10, 2),
        make_transaction(1, 5),
        make_transaction(1, 5),
        make_transaction(1, -5),
        make_transaction(1, 7, -1),
        make_transaction(None, None),
    ]
    write_inbox_file(
        inbox, "transactions", make_arrow_table("transactions", first_batch), 0
    )
    assert collect_sorted_rows(
        transactions.clean_transactions(make_context(days_ago(1))).result(), "seq_no"
    ) == [(1,)]
    files_before = list_data_files(tmp_path / "live/transactions")

    # This batch is written under the earlier score date and replayed under the later one.
    write_inbox_file(
        inbox,
        "transactions",
        make_arrow_table(
            "transactions", [make_transaction(1, 5), make_transaction(1, 6)], 10
        ),
        1,
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        transactions.clean_transactions(
            make_context(days_ago(1), StoppingLive)
        ).result()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "rewrite_partitions", stop)
        transactions.clean_transactions(make_context(AS_OF))

    write_inbox_file(
        inbox,
        "transactions",
        make_arrow_table(
            "transactions",
            [
                make_transaction(1, 6),
                make_transaction(None, None),
                make_transaction(1, 8),
            ],
            20,
        ),
        2,
    )
    assert collect_sorted_rows(
        transactions.clean_transactions(make_context(AS_OF)).result(), "seq_no"
    ) == [(1,), (2,), (6,), (11,), (22,)]
    quarantine_df = make_context(AS_OF).journal("quarantine/transactions").table.read()
    assert collect_sorted_rows(quarantine_df, "seq_no", "reason") == [
        (4, "negative_amount"),
        (5, "future_date"),
    ]
    assert files_before <= list_data_files(tmp_path / "live/transactions")


def test_ledger_merges_deferred_rows_without_overwriting_newer_changes(spark, tmp_path):
    initial_transactions = [
        make_transaction(1, 1, txn_id=1),
        make_transaction(1, 2, 9, txn_id=1),
        make_transaction(1, 3, txn_id=2),
        make_transaction(1, 4, txn_id=3),
    ]
    make_context, inbox = job_context_factory(
        spark, tmp_path, transactions=initial_transactions
    )
    changes = [(2, 20, 9), (4, 40, 0), (4, 41, 9), (5, 50, 9), (5, 51, 0), (5, 52, -1)]
    lines = [
        f"{txn_id},1,1,GROCERIES,{amount},{days_ago(days)},Aldport,online,completed"
        for txn_id, amount, days in changes
    ]
    write_inbox_file(
        inbox,
        "transaction_files",
        make_arrow_table("transaction_files", [{"line_text": line} for line in lines]),
        0,
    )

    def merge_and_collect_amounts(score_date) -> list[tuple]:
        return collect_sorted_rows(
            transactions.ledger_merge(make_context(score_date)).result(),
            "txn_id",
            "amount",
        )

    assert merge_and_collect_amounts(days_ago(1)) == [(1, 2), (2, 20), (4, 41), (5, 50)]
    with pytest.raises(Stopped):
        transactions.ledger_merge(make_context(AS_OF, StoppingOnLaterDate))
    assert merge_and_collect_amounts(AS_OF) == [
        (1, 1),
        (2, 20),
        (3, 4),
        (4, 41),
        (5, 51),
    ]
    assert collect_sorted_rows(
        make_context(AS_OF).journal("deferred_changes").table.read(), "txn_id", "amount"
    ) == [(5, 52)]


def test_daily_engagement_counts_each_view_exactly_once(spark, odd_data, tmp_path):
    streaming_counts_df = run_in_batches(
        spark, odd_data, tmp_path, engagement.daily_engagement, ["offer_views"]
    )
    assert_same_rows(
        streaming_counts_df,
        funnel.count_daily_views(CleanedFeeds(spark, odd_data).table("offer_views")),
    )


def test_late_row_retracts_alert_in_running_job(spark, tmp_path):
    static_feeds = CleanedFeeds(spark, write_inputs(tmp_path / "in"))
    context = Live(
        str(tmp_path / "inbox"),
        static_feeds,
        Warehouse(spark, str(tmp_path)),
        buckets=3,
    )
    rising_spend_rows = [
        make_transaction(1, 72000, 1, "WEDDING_VENUES"),
        make_transaction(1, 10, 50),
    ]
    write_inbox_file(
        tmp_path / "inbox",
        "transactions",
        make_arrow_table("transactions", rising_spend_rows),
        0,
    )
    running_job = transactions.life_event_alerts(
        replace(context, interval="200 milliseconds")
    )
    try:
        running_job.query.processAllAvailable()
        assert collect_sorted_rows(running_job.read()) == [(1, "marriage", 64.0, 60)]
        write_inbox_file(
            tmp_path / "next",
            "transactions",
            make_arrow_table("transactions", [make_transaction(1, 500000, 60)], 3),
            1,
        )
        (tmp_path / "next/transactions_raw/1.parquet").rename(
            tmp_path / "inbox/transactions_raw/1.parquet"
        )
        running_job.query.processAllAvailable()
        assert collect_sorted_rows(running_job.read()) == []
    finally:
        running_job.query.stop()


def test_batch_rewrites_only_affected_buckets_and_preserves_settings(spark, tmp_path):
    static_feeds = CleanedFeeds(spark, write_inputs(tmp_path / "in"))
    context = Live(
        str(tmp_path / "inbox"),
        static_feeds,
        Warehouse(spark, str(tmp_path)),
        buckets=4,
    )
    batches = [
        [],
        [make_transaction(customer_id, 10) for customer_id in range(40)],
        [make_transaction(7, 5)],
    ]
    for batch_index, rows in enumerate(batches):
        files_before = list_data_files(tmp_path / "live")
        write_inbox_file(
            tmp_path / "inbox",
            "transactions",
            make_arrow_table("transactions", rows, 100 * batch_index),
            batch_index,
        )
        spend_by_customer = dict(
            collect_sorted_rows(
                transactions.spend_velocity(context).result(),
                "customer_id",
                "current_spend",
            )
        )
    assert spend_by_customer == {
        customer_id: 15 if customer_id == 7 else 10 for customer_id in range(40)
    }
    assert (
        len({path.parent for path in files_before - list_data_files(tmp_path / "live")})
        == 1
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with pytest.raises(ValueError, match="4 buckets"):
        transactions.spend_velocity(replace(context, buckets=5))


def test_journal_bounds_file_count_and_prunes_buckets_by_customer(spark, tmp_path):
    context = Live(
        str(tmp_path / "inbox"),
        CleanedFeeds(spark, "unused"),
        Warehouse(spark, str(tmp_path)),
        buckets=3,
    )
    journal = context.customer_journal("events")
    for batch_id in [*range(20), 19]:
        journal.add(
            spark.range(12).selectExpr("id AS customer_id", f"{batch_id} AS event"),
            batch_id,
        )
    assert len(list_data_files(tmp_path / "live/events")) == 3 * JOURNAL_SLOTS

    customer_events_df = journal.rows_for(spark.range(7, 8).toDF("customer_id"))
    assert collect_sorted_rows(customer_events_df) == [
        (7, event) for event in range(20)
    ]
    # Corrupt the other buckets' files so the read fails if it opens any of them.
    (customer_slot,) = (
        journal.table.read().where("customer_id = 7").select("slot").first()
    )
    for path in list_data_files(tmp_path / "live/events"):
        if (
            int(path.parent.name.removeprefix("slot=")) // JOURNAL_SLOTS
            != customer_slot // JOURNAL_SLOTS
        ):
            path.write_bytes(b"not Parquet")
    assert (
        len(
            collect_sorted_rows(journal.rows_for(spark.range(7, 8).toDF("customer_id")))
        )
        == 20
    )


def test_cli_streams_csv_files_and_quarantines_invalid_rows(spark, tmp_path):
    (tmp_path / "inbox/transactions_raw").mkdir(parents=True)
    rows = make_arrow_table(
        "transactions",
        [
            make_transaction(1, 5),
            make_transaction(1, -5),
            make_transaction(1, 5, txn_date="soon"),
        ],
    )
    rows.to_pandas().to_csv(tmp_path / "inbox/transactions_raw/0.csv", index=False)
    path_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--input",
        write_inputs(tmp_path / "in"),
        "--output",
        str(tmp_path),
    ]
    options = ["--format", "csv", "--buckets", "2", "--as-of", str(AS_OF)]
    assert cli.main(["follow", "clean_transactions", *options, *path_args]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "live/transactions")), "seq_no"
    ) == [(1,)]
    quarantine_df = spark.read.parquet(str(tmp_path / "live/quarantine/transactions"))
    assert collect_sorted_rows(quarantine_df, "seq_no", "reason") == [
        (2, "negative_amount"),
        (3, "unparseable_date"),
    ]
