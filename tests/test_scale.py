"""Tests for query plan properties that affect scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from cardpulse.catalog import batch_jobs
from cardpulse.operators import skew
from cardpulse.operators.constraints import enforce_constraints
from cardpulse.operators.dedup import first_per_key
from cardpulse.operators.ledger import find_unapplied_changes
from cardpulse.operators.skew import (
    Split,
    broadcast_if_small,
    find_hot_keys,
    find_hot_keys_per_key_set,
    find_large_keys,
    lookup_join,
    salted_lookup_join,
    skewed_lookup_join,
)
from cardpulse.plans import inputs
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.plans.scoring import Part, build_customer_summary
from cardpulse.rules import DEFAULT_RULES
from tests.builders import AS_OF, make_transaction, write_inputs
from tests.support import collect_sorted_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def strip_engagement_fold(plan: str) -> str:
    """Remove the two collect_list calls the exact, event-ordered fold needs. Both are bounded (short history, chunk steps)."""
    return re.sub(r".*collect_list\(struct\((time|place),.*\n", "", plan)


@pytest.fixture
def skewed(spark):
    """Return 300,000 rows, a third of which have key 0."""
    return spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id AS seq_no"
    )


def test_split_spreads_only_hot_key_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    split = Split.by_key(skewed, "key", find_hot_keys(skewed, ["key"], share=0.01))
    partitioned_df = split.transform(lambda df: df.distinct()).union()
    assignments_pdf = partitioned_df.withColumn(
        "task", F.spark_partition_id()
    ).toPandas()
    tasks_per_key = assignments_pdf.groupby("key").task.nunique()
    assert len(assignments_pdf) == 300_000
    assert tasks_per_key[tasks_per_key > 1].index.tolist() == [0]
    assert assignments_pdf.task.value_counts().max() < 300_000 / 10


def test_find_large_keys_matches_large_keys_or_all_keys_above_list_limit(
    skewed, monkeypatch
):
    assert find_large_keys(skewed, "key", 200_000) is None
    assert collect_sorted_rows(
        skewed.where(find_large_keys(skewed, "key", 10_000)).select("key").distinct()
    ) == [(0,)]
    monkeypatch.setattr(skew, "_LISTED_KEYS", 0)
    assert skewed.where(~find_large_keys(skewed, "key", 10_000)).isEmpty()


def test_lookup_join_allows_aqe_skew_join_between_aggregations(skewed, settings):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    totals_df = (
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.expr("sum(seq_no * count)"))
    )
    assert len(totals_df.collect()) == 5000
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    ("how", "rows"), [("left", 300_000), ("inner", 199_960), ("left_anti", 100_040)]
)
def test_skewed_lookup_join_does_not_shuffle_hot_key(
    spark, skewed, settings, how, rows
):
    settings({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    facts_df = skewed.withColumn("key", F.expr("if(seq_no % 3 = 0, NULL, key)"))
    null_and_even_keys_df = spark.range(0, 5000, 2).selectExpr(
        "int(nullif(id, 0)) AS key", "id AS detail"
    )
    joined_df = skewed_lookup_join(
        facts_df, null_and_even_keys_df, ["key"], how
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = [count for _, count in joined_df.groupBy("task").count().collect()]
    assert sum(rows_per_task) == rows
    assert max(rows_per_task) < 300_000 / 10


def test_broadcast_hint_applies_only_within_row_limit(spark, skewed, settings):
    settings(NO_BROADCAST)
    keys_df = spark.range(100).toDF("key")
    assert "Broadcast" in get_executed_plan(
        skewed.join(broadcast_if_small(keys_df, row_limit=100), "key")
    )
    assert "Broadcast" not in get_executed_plan(
        skewed.join(broadcast_if_small(keys_df, row_limit=99), "key")
    )


def test_first_per_key_partially_deduplicates_before_shuffle(skewed):
    string_column_plan = get_executed_plan(
        first_per_key(skewed.withColumn("note", F.lit("x")), ["key"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .*Partial", string_column_plan)
    assert re.search(
        r"Exchange.*\n.*HashAggregate.*partial_min_by",
        get_executed_plan(first_per_key(skewed, ["key"])),
    )


@pytest.mark.parametrize(("tables", "n_scans"), [("small_data", 1), ("large_data", 2)])
def test_all_engines_and_dates_share_one_pruned_scan_plus_one_for_hot_keys(
    request, spark, settings, tables, n_scans
):
    settings({**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"})
    feeds = CleanedFeeds(spark, request.getfixturevalue(tables))
    dates = [AS_OF.replace(month=n) for n in (4, 5, 6)]
    plan = get_executed_plan(
        build_customer_summary(feeds, dates, Part.ALL, DEFAULT_RULES)
    )
    scans = [line for line in plan.splitlines() if "transactions_raw" in line]
    assert len(scans) == n_scans
    assert all(
        "IsNotNull(customer_id)" in scan
        and "txn_id" not in scan
        and "created_at" not in scan
        for scan in scans
    )
    assert not re.findall(
        "SortAggregate|ObjectHashAggregate", strip_engagement_fold(plan)
    )
    assert (
        re.findall(r"(\w+Join) \[[^]]*merchant_id", plan)
        == ["BroadcastHashJoin"] * n_scans
    )


def test_merchants_above_broadcast_limit_join_only_latest_purchases_per_customer(
    spark, large_data, settings, monkeypatch
):
    settings(NO_BROADCAST)
    broadcast_join_df = build_customer_summary(
        CleanedFeeds(spark, large_data), [AS_OF], Part.EVENTS, DEFAULT_RULES
    )
    monkeypatch.setattr(inputs, "BROADCAST_MERCHANTS", 0)
    shuffle_join_df = build_customer_summary(
        CleanedFeeds(spark, large_data), [AS_OF], Part.EVENTS, DEFAULT_RULES
    )
    _, plan_below_join = re.split(
        r"Join \[[^]]*merchant_id", get_executed_plan(shuffle_join_df)
    )
    assert re.search(
        r"merchant_id#\d+L\], functions=\[max\(txn_date",
        plan_below_join.split("FileScan")[0],
    )
    assert collect_sorted_rows(
        shuffle_join_df, *broadcast_join_df.columns
    ) == collect_sorted_rows(broadcast_join_df)


def test_salted_lookup_join_scans_once_and_spreads_hot_key(spark, skewed, settings):
    settings({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    is_hot_key, is_hot_seq_no = find_hot_keys_per_key_set(
        skewed, [["key"], ["seq_no"]], share=0.01
    )
    joined_df = salted_lookup_join(
        skewed,
        spark.range(5000).selectExpr("id AS key", "id AS detail"),
        "key",
        is_hot_key,
        "seq_no",
    )
    rows_per_task = [
        count
        for _, count in joined_df.where("key <=> detail")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        is_hot_seq_no is None
        and get_executed_plan(joined_df).count("Range (0, 300000") == 1
    )
    assert sum(rows_per_task) == 300_000 and max(rows_per_task) < 300_000 / 6


def test_unique_constraint_keeps_first_row_of_hot_transaction_id(spark, tmp_path):
    transactions = [
        make_transaction(1, i, txn_id=0 if i % 2 else i) for i in range(1, 9_001)
    ]
    feeds = CleanedFeeds(spark, write_inputs(tmp_path, transactions=transactions))
    input_count, accepted_df, rejected_df = enforce_constraints(
        "transactions", feeds, parents=feeds
    )
    assert collect_sorted_rows(accepted_df.where("txn_id = 0"), "seq_no") == [(1,)]
    assert (input_count, accepted_df.count()) == (9_000, 4_501)
    assert collect_sorted_rows(rejected_df.groupBy("reason").count()) == [
        ("unique.txn_id", 4_499)
    ]


def test_small_change_batch_filters_ledger_with_semi_join_before_shuffle(
    spark, settings
):
    settings(NO_BROADCAST)
    columns = ["id AS txn_id", "id AS line_id", "id AS txn_month"]
    ledger_df, changes_df = (
        spark.range(size).selectExpr(*columns) for size in (999, 3)
    )
    plan_above_ledger_scan = get_executed_plan(
        find_unapplied_changes(changes_df, ledger_df)
    ).split("Range (0, 999")[0]
    assert (
        "LeftSemi" in plan_above_ledger_scan.rpartition("Exchange hashpartitioning")[2]
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "conversion_attribution",
        "customer_score_profile",
        "engagement_multiplier",
        "event_recommendation",
        "rfm_equal_groups",
        "rolling_category_spend",
        "spend_cohorts",
        "velocity_calendar",
        "view_click_attribution",
    ],
)
def test_row_level_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_data, settings, name
):
    settings(NO_BROADCAST)
    plan = strip_engagement_fold(
        get_executed_plan(batch_jobs()[name](spark, small_data))
    )
    assert not re.findall(
        r"Python|Pandas|Cartesian|NestedLoop|SinglePartition|collect_list|collect_set",
        plan,
    )
