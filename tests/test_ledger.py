import re
from datetime import date
from decimal import Decimal

import pytest

from cardpulse.jobs import ledger
from cardpulse.jobs.ledger import ledger_archive, ledger_merge, transaction_file_ingest
from cardpulse.sources.tables import Table
from tests.builders import make_transaction, write_inputs
from tests.support import Stopped, list_data_files, collect_sorted_rows, stop


def line(txn_id="1", amount="5", txn_date="2026-06-01", city="Aldport") -> str:
    return f"{txn_id},1,1,GROCERIES,{amount},{txn_date},{city},online,completed"


# Synthetic CSV lines mapped to their expected reject reason (None if valid). Most are deliberately corrupted.
LINES = {
    line(city='"Fort ""Old"", East "'): None,
    line(txn_id='"007"', amount="-0.5", city='""'): None,
    line(city='"' + '""x' * 50_000 + '"'): None,
    line(txn_id=str(2**63 - 1), amount=""): None,
    line(city='"unclosed'): "malformed",
    line(city='stray"quote'): "malformed",
    line(city='"closed"early'): "malformed",
    line() + ",": "malformed",
    line() + ',"': "malformed",
    "1,1,1,GROCERIES": "malformed",
    " ": "malformed",
    line(txn_id=str(2**63)): "bad_number",
    line(txn_id="-1"): "bad_number",
    line(txn_id=" 1"): "bad_number",
    line(txn_id="", amount="1.234"): "bad_number",
    line(amount='"1,250.00"'): "bad_number",
    line(amount="12345678901"): "bad_number",
    line(txn_id=""): "missing_id",
    ",,,,,,,,": "missing_id",
}


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines = [
        *[{"line_text": text} for text in LINES],
        {"line_text": ""},
        {"line_text": line(), "line_no": 1},
    ]
    inputs = write_inputs(tmp_path / "in", transaction_files=lines)
    rows = sorted(transaction_file_ingest(spark, inputs, str(tmp_path)).collect())
    assert [row.reject_reason for row in rows] == list(LINES.values())
    assert rows[0].txn_city == 'Fort "Old", East '
    assert (rows[1].txn_id, rows[1].amount, rows[1].txn_city) == (
        7,
        Decimal("-0.5"),
        None,
    )
    assert all(set(row[3:-1]) == {None} for row in rows if row.reject_reason)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine/transaction_files"))
    assert dict(collect_sorted_rows(quarantine, "line_text", "reject_reason")) == {
        text: reason for text, reason in LINES.items() if reason
    }


def test_merge_moves_rows_between_month_partitions_and_ignores_stale_changes(
    spark, tmp_path
):
    transactions = [
        make_transaction(1, 1, txn_date="2026-01-10"),
        make_transaction(1, 2, txn_date="2026-02-10"),
    ]

    def run_merge(name: str, changes: dict[int, str]) -> list[tuple]:
        lines = [
            {"line_id": line_id, "line_text": text} for line_id, text in changes.items()
        ]
        inputs = write_inputs(
            tmp_path / name, transactions=transactions, transaction_files=lines
        )
        return collect_sorted_rows(
            ledger_merge(spark, inputs, str(tmp_path)),
            "txn_id",
            "amount",
            "txn_month",
            "line_id",
        )

    run_merge("nothing", {})
    february_files = list_data_files(tmp_path / "ledger/txn_month=2026-02-01")
    expected = [(1, 7, date(2026, 3, 1), 20), (2, 2, date(2026, 2, 1), None)]
    assert (
        run_merge("newer", {20: line("1", "7", "2026-03-01"), 21: line("2", "-1")})
        == expected
    )
    assert run_merge("older", {10: line("1", "6", "2026-01-01"), 11: line("3")}) == [
        *expected,
        (3, 5, date(2026, 6, 1), 11),
    ]
    assert list_data_files(tmp_path / "ledger/txn_month=2026-02-01") == february_files


def test_single_change_prunes_to_one_index_bucket_and_month_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    transactions = [
        make_transaction(1, i, txn_date=f"2026-0{1 + i % 5}-10") for i in range(100)
    ]
    partition_filters = set()
    original_materialize = ledger.materialize
    original_merge_changes = ledger.merge_changes

    def run_merge(line_id: int, txn_date: str) -> list[tuple]:
        lines = [{"line_id": line_id, "line_text": line("1", "7", txn_date)}]
        inputs = write_inputs(
            tmp_path / txn_date, transactions=transactions, transaction_files=lines
        )
        return collect_sorted_rows(
            ledger_merge(spark, inputs, str(tmp_path)).filter("txn_id = 1"),
            "txn_month",
            "line_id",
        )

    def materialize_spy(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        partition_filters.update(
            re.sub(r"#\d+", "", predicate)
            for predicate in re.findall(r"PartitionFilters: \[(.+?)\], Push", plan)
        )
        return original_materialize(df)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ledger, "materialize", materialize_spy)
        patch.setattr(
            ledger, "merge_changes", lambda *args: stop(original_merge_changes(*args))
        )
        run_merge(10, "2026-03-01")
    bucket_filter, month_filter = sorted(partition_filters)
    assert re.search(
        r"bucket as string\) = \d\)$", bucket_filter
    ) and month_filter.endswith("txn_month as string) = 2026-01-01)")
    assert run_merge(11, "2026-04-01") == [(date(2026, 4, 1), 11)]


def test_archive_recovers_from_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    amounts_by_date = {"2025-04-01": None, "2025-05-31": 2, "2025-06-01": 3}
    transactions = [
        make_transaction(1, amount, txn_date=txn_date)
        for txn_date, amount in amounts_by_date.items()
    ]
    inputs = write_inputs(tmp_path / "in", transactions=transactions)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "replace_partitions", stop)
        ledger_archive(spark, inputs, str(tmp_path))

    expected = [
        (date(2025, 4, 1), "archive", 1, 0),
        (date(2025, 5, 1), "archive", 1, 2),
        (date(2025, 6, 1), "live", 1, 3),
    ]
    assert collect_sorted_rows(ledger_archive(spark, inputs, str(tmp_path))) == expected
    files_before_rerun = list_data_files(tmp_path)
    assert collect_sorted_rows(ledger_archive(spark, inputs, str(tmp_path))) == expected
    assert list_data_files(tmp_path) == files_before_rerun
