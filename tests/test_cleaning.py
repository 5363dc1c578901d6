import json
from datetime import date, datetime

import pytest

from cardpulse.jobs.cleaning import clean_raw_files
from cardpulse.operators import cleaning
from cardpulse.reports.data_quality import constraint_violations, eligible_transactions
from cardpulse.sql_definitions import get_sql
from tests.builders import (
    AS_OF,
    CATEGORIES,
    make_transaction,
    make_feed_df,
    write_inputs,
)
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

# Synthetic transactions covering each type of data quality issue.
RAW_TRANSACTIONS = [
    make_transaction(1, 10, txn_date="2026-03-04", status="pending"),
    make_transaction(1, 10, txn_date="03/04/2026", category="groceries"),
    make_transaction(1, 11, txn_date="x"),
    make_transaction(1, -1, days=-1),
    make_transaction(1, "-0.01"),
    make_transaction(1, 0, category=None),
    make_transaction(None, None, merchant_id=None),
    make_transaction(None, None, merchant_id=None),
    make_transaction(1, 0, category=None, txn_id=6, seq_no=6),
]


@pytest.fixture
def raw(spark):
    return make_feed_df(spark, "transactions", RAW_TRANSACTIONS)


@pytest.fixture
def categories(spark):
    return make_feed_df(spark, "merchant_categories", CATEGORIES)


def test_keeps_first_valid_row_per_purchase(raw, categories):
    clean_df = cleaning.clean_transactions(raw, categories, AS_OF)
    assert collect_sorted_rows(
        clean_df, "seq_no", "merchant_category", "amount", "txn_date"
    ) == [
        (1, "GROCERIES", 10, date(2026, 3, 4)),
        (6, "UNCATEGORISED", 0, AS_OF),
        (7, "GROCERIES", None, AS_OF),
    ]
    assert collect_sorted_rows(
        cleaning.clean_transactions(clean_df, categories, AS_OF)
    ) == collect_sorted_rows(clean_df)


def test_rejected_rows_report_first_failed_rule(raw):
    assert collect_sorted_rows(
        cleaning.get_rejected_transactions(raw, AS_OF),
        "seq_no",
        "reason",
        "kept_seq_no",
    ) == [
        (2, "duplicate", 1),
        (3, "unparseable_date", None),
        (4, "future_date", None),
        (5, "negative_amount", None),
        (6, "duplicate", 6),
        (8, "duplicate", 7),
    ]


def test_anomaly_counts_exclude_rows_rejected_by_earlier_rules(spark, raw, categories):
    counts = cleaning.anomaly_counts(
        raw, categories, make_feed_df(spark, "offer_views", []), AS_OF
    )
    assert dict(
        collect_sorted_rows(
            counts.filter("table_name = 'transactions'"), "anomaly", "row_count"
        )
    ) == {
        "date_formats_corrected": 2,
        "unparseable_dates": 1,
        "future_dates": 1,
        "negative_spends": 1,
        "invalid_categories": 3,
        "duplicates": 3,
    }


def test_later_customer_version_does_not_fill_nulls_or_change_consent(spark):
    versions = [
        {"customer_id": 1, "seq_no": 9, "opted_out": 0},
        {"customer_id": 1, "city": None, "opted_out": None},
    ]
    clean_df = cleaning.clean_customers(make_feed_df(spark, "customers", versions))
    assert collect_sorted_rows(clean_df, "city", "opted_out", "created_at") == [
        (None, None, date(2020, 1, 1))
    ]


def test_offer_views_have_numeric_click_flag_and_timestamps_truncated_to_seconds(spark):
    views = [
        {"was_clicked": "True", "viewed_at": datetime(2026, 1, 1, 1, 2, 3, 999999)},
        {"view_id": 1},
    ]
    clean_df = cleaning.clean_log(
        make_feed_df(spark, "offer_views", views), "offer_views"
    )
    assert collect_sorted_rows(clean_df, "was_clicked", "viewed_at") == [
        (1, datetime(2026, 1, 1, 1, 2, 3))
    ]


def test_purchase_first_received_as_pending_is_not_eligible(spark, tmp_path):
    result = eligible_transactions(
        spark,
        write_inputs(
            tmp_path,
            transactions=[
                *RAW_TRANSACTIONS,
                make_transaction(2, 5, status="COMPLETED"),
            ],
        ),
    )
    assert collect_sorted_rows(result, "seq_no", "is_positive", "is_consenting") == [
        (6, False, True),
        (10, True, False),
    ]


def test_cleaning_job_summary_and_report_match_reference_sql(spark, odd_data, tmp_path):
    assert_matches_sql(
        clean_raw_files(spark, odd_data, str(tmp_path)),
        get_sql("cleaning_summary"),
        odd_data,
    )
    report = json.loads((tmp_path / "reports/cleaning.json").read_text())
    datasets = report["datasets"].items()
    counters = [
        (name, *counter)
        for name, entry in datasets
        for counter in entry.get("anomalies", {}).items()
    ]
    assert sorted(counters) == sorted(run_sql(get_sql("anomaly_counts"), odd_data)[1])
    assert datetime.fromisoformat(report["run_time"])
