"""Tests that KeySet matches a plain semi or anti join at any size and shuffles few non-matching rows."""

import pytest

from cardpulse.operators import membership
from cardpulse.operators.membership import KeySet
from tests.support import collect_sorted_rows

SIZE_LIMIT_OVERRIDES = {
    "broadcast": {},
    "filtered": {"BROADCAST_ROW_LIMIT": 0},
    "crowded_filter": {"BROADCAST_ROW_LIMIT": 0, "FILTER_WORDS": 10},
    "too_many_to_filter": {"BROADCAST_ROW_LIMIT": 0, "FILTER_WORDS": 1},
}


def count_exchange_rows(df, node_name: str, metric: str) -> list[int]:
    """Execute the DataFrame's physical plan and return the row count of each exchange named `node_name`."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes = [plan]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


@pytest.mark.parametrize(
    "limits", SIZE_LIMIT_OVERRIDES.values(), ids=SIZE_LIMIT_OVERRIDES
)
def test_key_set_handles_nulls_duplicates_and_narrower_key_types(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(membership, name, value)
    df = spark.range(2_000).selectExpr(
        "id",
        "if(id = 1, 5000000000, nullif(id % 400, 0)) AS account",
        "string(nullif(id % 3, 0)) AS city",
    )
    keys_df = spark.range(0, 1_500, 10).selectExpr(
        "string(nullif(id % 3, 0)) AS city", "int(nullif(id % 400, 0)) AS account"
    )
    expected_keys = set(collect_sorted_rows(keys_df, "account", "city"))
    all_rows = collect_sorted_rows(df)
    key_set = KeySet(keys_df)
    assert (None, None) in expected_keys
    assert collect_sorted_rows(key_set.matching(df)) == [
        row for row in all_rows if row[1:] in expected_keys
    ]
    assert collect_sorted_rows(key_set.others(df)) == [
        row for row in all_rows if row[1:] not in expected_keys
    ]


def test_empty_key_set_matches_no_rows(spark):
    key_set = KeySet(spark.range(0))
    assert (
        key_set.matching(spark.range(3)).count(),
        key_set.others(spark.range(3)).count(),
    ) == (0, 3)


def test_large_key_set_shuffles_few_unmatched_rows_and_broadcasts_only_filter(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    n_rows, n_keys = 6_000_000, 120_000
    df = spark.range(n_rows)
    key_set = KeySet(spark.range(0, n_rows, n_rows // n_keys))
    for result_df in (key_set.matching(df), key_set.others(df)):
        n_shuffled = sum(
            count_exchange_rows(result_df, "Exchange", "shuffleRecordsWritten")
        )
        assert 0 <= n_shuffled - 2 * n_keys < n_rows / 100
        assert (
            max(count_exchange_rows(result_df, "BroadcastExchange", "numOutputRows"))
            <= n_keys / 4
        )
