import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardpulse.operators import ranking
from cardpulse.operators.ranking import (
    compute_approximate_cuts,
    equal_ends,
    compute_exact_cuts,
    assign_group,
    quantile_ends,
    with_position,
)
from cardpulse.sources.scratch import create_small_dataframe
from tests.builders import days_ago
from tests.support import collect_sorted_rows

SCHEMA = "score_date date, customer_id bigint, spend decimal(22,2)"


def reference_group_numbers(size: int, ends) -> list[int]:
    return (1 + np.searchsorted(ends(size, 5), np.arange(1, size + 1))).tolist()


@given(st.integers(2, 3000))
def test_quantile_ends_match_pandas(size):
    assert (
        reference_group_numbers(size, quantile_ends)
        == (pd.qcut(np.arange(1, size + 1), 5, labels=False) + 1).tolist()
    )


@given(st.integers(1, 3000))
def test_equal_ends_assign_remainder_to_earlier_groups(size):
    parts = np.array_split(np.arange(size), 5)
    assert reference_group_numbers(size, equal_ends) == [
        group for group, part in enumerate(parts, 1) for _ in part
    ]


@pytest.mark.parametrize("ends", [quantile_ends, equal_ends])
def test_groups_match_full_sort_for_small_inputs_ties_and_extreme_values(spark, ends):
    rng = random.Random(3)
    values = [
        *map(
            Decimal,
            (
                "0",
                "0.01",
                "5",
                "5",
                "5",
                "99999999999999999999.98",
                "99999999999999999999.99",
            ),
        )
    ]
    ids = [-(2**63), *range(-300, 300), *range(2**63 - 600, 2**63)]
    rows, expected = [], []
    for size in (1, 2, 3, 4, 6, 7, 11, 999):
        customers = sorted(
            (rng.choice(values), customer) for customer in rng.sample(ids, size)
        )
        rows += [(days_ago(size), customer, value) for value, customer in customers]
        expected += [
            (days_ago(size), c, group)
            for (_, c), group in zip(customers, reference_group_numbers(size, ends))
        ]
    df = create_small_dataframe(spark, rows, SCHEMA)
    grouped_df = df.select(
        "score_date",
        "customer_id",
        assign_group("spend", compute_exact_cuts(df, ["spend"], 5, ends)),
    )
    assert collect_sorted_rows(grouped_df) == sorted(expected)


def test_cuts_are_exact_when_one_sampling_pass_is_insufficient(spark):
    df = spark.range(0, 300_001, 1, 40).selectExpr(
        "DATE '2026-06-05' AS score_date",
        "id AS customer_id",
        "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS spend",
    )
    sorted_rows = (
        df.toPandas()
        .sort_values(["spend", "customer_id"])[["spend", "customer_id"]]
        .to_numpy()
    )
    (cuts,) = compute_exact_cuts(df, ["spend"], 5, quantile_ends)["spend"].values()
    assert cuts == [
        tuple(sorted_rows[end - 1].tolist())
        for end in quantile_ends(len(sorted_rows), 5)
    ]


def test_per_task_sort_size_is_bounded_for_tied_customers_with_large_ids(
    spark, monkeypatch
):
    original_narrow = ranking._narrow
    sorted_row_counts = []

    def narrow_spy(*args):
        brackets = original_narrow(*args)
        sorted_row_counts.extend(bracket.sorted for bracket in brackets.values())
        return brackets

    monkeypatch.setattr(ranking, "_narrow", narrow_spy)
    monkeypatch.setattr(ranking, "BRACKET_ROWS", 3_000)
    df = spark.range(2**62, 2**62 + 100_000).selectExpr(
        "DATE '2026-06-05' AS score_date", "id AS customer_id", "7 AS spend"
    )
    (cuts,) = compute_exact_cuts(df, ["spend"], 5, equal_ends)["spend"].values()
    assert cuts == [(7, 2**62 + 20_000 * group - 1) for group in (1, 2, 3, 4)]
    assert max(sorted_row_counts) < 4_000


@pytest.mark.parametrize("size", [1, 2, 7, 50_000])
def test_approximate_cuts_are_within_tolerance_of_exact_cuts(spark, size):
    df = spark.range(1, size + 1).selectExpr(
        "DATE '2026-06-05' AS score_date", "id AS customer_id", "id AS spend"
    )
    (cuts,) = compute_approximate_cuts(df, ["spend"], 5, quantile_ends)[
        "spend"
    ].values()
    assert all(
        abs(cut.value - end) <= size // 1000
        for cut, end in zip(cuts, quantile_ends(size, 5), strict=True)
    )


def test_positions_match_row_number_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "if(id % 5 = 0, NULL, id % 2) AS list", "id % 7 AS score", "id"
    )
    expected = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY list ORDER BY score DESC, id))"
    )
    assert collect_sorted_rows(
        with_position(df, ["list"], [F.desc("score"), "id"])
    ) == collect_sorted_rows(expected)
