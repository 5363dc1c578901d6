from datetime import date, datetime

import pytest
from cardpulse.operators.cleaning import clean_transactions
from cardpulse.sources.csv_files import read_csv, write_csv
from cardpulse.sources.feeds import read_feed
from cardpulse.sources.scratch import materialize
from tests.builders import AS_OF, make_transaction, make_feed_df, write_inputs
from tests.support import collect_sorted_rows

# Synthetic strings covering edge cases that commonly break CSV files and databases.
CSV_EDGE_CASE_TEXTS = [
    "comma, inside",
    '"quoted" and ""doubled""',
    "ends in a backslash\\",
    'backslash before a quote \\"',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "  padded  ",
    " ",
    "# not a comment",
    "NULL",
    "Зорвиника 霧鐘湊 🙂",
    "long " * 10_000,
    None,
]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    timestamps = [datetime(2026, 3, 8, 2, 30, 0, 123456), datetime(1999, 1, 1)]
    rows = [
        make_transaction(
            1, "-9999999999.99", txn_city=text, created_at=timestamps[i % 2]
        )
        for i, text in enumerate(CSV_EDGE_CASE_TEXTS)
    ]
    source_df = make_feed_df(spark, "transactions", rows)
    write_csv(source_df, str(tmp_path / "transactions_raw.csv"))
    assert collect_sorted_rows(
        read_feed(spark, str(tmp_path), "transactions")
    ) == collect_sorted_rows(source_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_exported_by_other_tools(spark, tmp_path, line_end):
    lines = [
        "open_id,customer_id,campaign_id,offer_category,opened_at,device_type,seq_no",
        '1,,"spring, early","",2026-01-02 03:04:05,mobile,10',
        "",
    ]
    (tmp_path / "email_opens_raw.csv").write_bytes(line_end.join(lines).encode())
    expected = [
        (1, None, "spring, early", None, datetime(2026, 1, 2, 3, 4, 5), "mobile", 10)
    ]
    assert (
        collect_sorted_rows(read_feed(spark, str(tmp_path), "email_opens")) == expected
    )


def test_single_csv_file_may_omit_seq_no_and_created_at(spark, tmp_path):
    lines = [
        "\ufeffstatus,txn_id,customer_id,merchant_id,merchant_category,amount,txn_date,txn_city,channel,note",
        "pending,9,1,1,GROCERIES,12.5,2026-01-02,,online,first",
        "completed,3,1,1,GROCERIES,12.50,01/02/2026,,online,again",
    ]
    input_dir = write_inputs(tmp_path / "parquet")
    (tmp_path / "transactions_raw.csv").write_text("\n".join(lines), "utf-8")
    raw_df = read_feed(spark, str(tmp_path), "transactions")
    (row,) = clean_transactions(
        raw_df, read_feed(spark, input_dir, "merchant_categories"), AS_OF
    ).collect()
    assert raw_df.dtypes == read_feed(spark, input_dir, "transactions").dtypes
    assert (row.txn_id, row.status) == (9, "pending") and row.created_at

    (tmp_path / "merchants_raw.csv").write_text(
        "merchant_id,merchant_name,category_id,city\n"
    )
    with pytest.raises(ValueError, match="is_partner"):
        read_feed(spark, str(tmp_path), "merchants")


def test_large_single_line_csv_is_split_into_partitions_in_file_order(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    lines = [f'{i},"Shop, No. {i}",1,Aldport,0' for i in range(5_000)]
    header = "merchant_id,merchant_name,category_id,city,is_partner"
    (tmp_path / "merchants_raw.csv").write_text("\n".join([header, *lines]))
    merchants_df = read_feed(spark, str(tmp_path), "merchants", single_line=True)
    seq_nos, merchant_ids, partition_ids = zip(
        *collect_sorted_rows(
            merchants_df.selectExpr("seq_no", "merchant_id", "spark_partition_id()")
        )
    )
    assert (
        list(merchant_ids) == list(range(5_000))
        and len(set(seq_nos)) == 5_000
        and len(set(partition_ids)) > 5
    )


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_read_csv_fails_on_swapped_columns_or_malformed_values(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "a int, b int").collect()


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="customers_raw"):
        read_feed(spark, str(tmp_path), "customers")
