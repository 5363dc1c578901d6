"""Tests that incremental batch loads produce the same warehouse as a single full load."""

import shutil

import pytest
from cardpulse.jobs.increments import incremental_warehouse_load
from cardpulse.sources.scratch import materialize
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import Warehouse
from tests.builders import make_transaction
from tests.support import collect_sorted_rows, stop

FIRST_BATCH = {
    "customers": [{"customer_id": 1}, {"customer_id": 3, "age": None}],
    "merchants": [{"merchant_id": 1}],
    "transactions": [
        make_transaction(1, 1, txn_id=1, txn_date="0202-05-09"),
        make_transaction(
            2, 2, 40, txn_id=2
        ),  # Supersedes the next row (same txn_id) once its customer arrives.
        make_transaction(1, 3, 70, txn_id=2),
        make_transaction(
            9, 4, txn_id=4, merchant_id=2
        ),  # Merchant arrives late; customer never arrives.
        make_transaction(1, None, txn_id=5),
        make_transaction(1, 6, txn_id=6),
        make_transaction(
            2, 7, txn_id=6
        ),  # Customer arrives late, but txn_id duplicates an earlier row.
    ],
    "campaign_clicks": [
        {"click_id": 1, "customer_id": 2},
        {"click_id": 2, "channel": "fax"},
    ],
}
SECOND_BATCH = {
    "customers": [
        {"customer_id": 2, "opted_out": 1},
        {"customer_id": 3},
        {"customer_id": 1, "opted_out": 1},
    ],
    "merchants": [{"merchant_id": 2}],
    "transactions": [
        make_transaction(
            1, 1, txn_id=11, txn_date="5/9/0202"
        ),  # Duplicates of a loaded and a quarantined transaction.
        make_transaction(1, None, txn_id=12),
        make_transaction(1, 8, txn_id=1),
        make_transaction(3, 9, txn_id=13),
        make_transaction(2, 10, txn_id=14),
    ],
    "campaign_clicks": [{"click_id": 2}, {"click_id": 3}],
}
SECOND_BATCH = {
    feed: [{**row, "seq_no": seq_no} for seq_no, row in enumerate(rows, 100)]
    for feed, rows in SECOND_BATCH.items()
}
TABLES = [
    *FIRST_BATCH,
    *[f"quarantine/{name}" for name in FIRST_BATCH],
    "opt_out_registry",
    "superseded_transactions",
]


def stored(spark, warehouse_dir) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(Warehouse(spark, str(warehouse_dir)).read(name))
        for name in TABLES
    }


def test_load_fails_when_input_dir_has_no_feeds(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the raw feeds"):
        incremental_warehouse_load(spark, str(tmp_path / "mistyped"), str(tmp_path))
