"""Generate copies of the input tables with injected data quality issues for tests."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from cardpulse.sources.feeds import dataset_name
from cardpulse.sources.schemas import INPUTS
from tests.builders import make_arrow_table, make_transaction

NON_NULL_COLUMNS = {"seq_no", "created_at", "score_date", "converted", "group_type"}
MAX_ID = 2**63 - 1

# Synthetic rows covering edge cases that random corruption would not produce.
EXTRA_ROWS = {
    "customers": [
        {"customer_id": MAX_ID, "city": "Zürich "},
        {"customer_id": -5, "opted_out": 2},
    ],
    "merchants": [{"merchant_name": ' "Quoted", back\\slash\nand Ünïcödé 店 '}],
    "transactions": [
        *[
            make_transaction(MAX_ID, "9999999999.99", days, "WEDDING_VENUES")
            for days in (0, 1, 40, 75, 110)
        ],
        *[make_transaction(MAX_ID, 0, 2, "NEW_CITY_UTILITIES", txn_city="ZURICH")],
        *[make_transaction(-5, 20, days) for days in (3, 33, 63, 93)],
        *[make_transaction(-6, 0, 10), make_transaction(-7, 5, 4000)],
        *[
            make_transaction(-5, 7, txn_date=text)
            for text in (" 2026-01-05", "2026-01-05\n", "1/2/26")
        ],
        *[
            make_transaction(-5, 7, txn_date=text)
            for text in ("0000-01-01", "29/02/2026")
        ],
    ],
    "campaign_clicks": [
        {"customer_id": MAX_ID, "clicked_at": datetime(2026, 3, 8, 2, 30, 0, 999999)}
    ],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, injecting nulls, exact duplicates, re-sent IDs, extreme values and key skew.

    The skew assigns about a third of the rows to a single customer.
    """
    rng = random.Random(7)
    hot_customer_id = pq.read_table(f"{source_dir}/offer_conversions.parquet")[
        "customer_id"
    ][0].as_py()
    for feed, schema in INPUTS.items():
        rows = pq.read_table(f"{source_dir}/{dataset_name(feed)}.parquet").to_pylist()
        if feed not in ("merchant_categories", "transaction_files"):
            dedup_key = "seq_no" if "seq_no" in schema.names else schema.names[0]
            rows = list({row[dedup_key]: row for row in rows}.values())
            protected_columns = (
                NON_NULL_COLUMNS
                | {schema.names[0]}
                | ({"customer_id"} if feed == "offer_conversions" else set())
            )
            for row in rows:
                if (
                    "customer_id" in schema.names[1:]
                    and feed != "opt_out_requests"
                    and rng.random() < 0.33
                ):
                    row["customer_id"] = hot_customer_id
                row.update(
                    {
                        name: None
                        for name in schema.names
                        if name not in protected_columns and rng.random() < 0.01
                    }
                )
        if "seq_no" in schema.names:
            resent_rows = [
                {**row, "seq_no": row["seq_no"] + 10**9}
                for row in rng.sample(rows, len(rows) // 20)
            ]
            rows += (
                resent_rows
                + rng.choices(rows, k=len(rows) // 20)
                + [rows[0]] * 25
                + EXTRA_ROWS.get(feed, [])
            )
        rng.shuffle(rows)
        table = make_arrow_table(feed, rows, first_number=10**12)
        pq.write_table(
            table, output_dir / f"{dataset_name(feed)}.parquet", row_group_size=500
        )
    return str(output_dir)
