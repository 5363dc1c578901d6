from dataclasses import replace
from decimal import Decimal

import pytest

from cardpulse.jobs.scoring import approx_rfm_scores, customer_rfm, load_rfm_boundaries
from cardpulse.operators import priority, rfm, velocity
from cardpulse.reports.value import rfm_raw
from cardpulse.rules import DEFAULT_RULES, PriorityRules
from cardpulse.sources.scratch import create_small_dataframe
from cardpulse.sources.warehouse import Warehouse
from tests.builders import AS_OF, make_transaction, days_ago, write_inputs
from tests.support import collect_sorted_rows

RFM_SCHEMA = "customer_id bigint, score_date date, recency_days bigint, frequency bigint, monetary int"

# Spend per calendar month, starting with the score date's month and going back.
MONTHLY_SPEND_BY_CUSTOMER = {
    1: [2000, 1200, 1000, 1300, 1100, 1200, 1000],
    2: ["0.10"] * 7,
    3: [1500, 1000],
    4: [0, 0, 300, 0, 100, 200, 300],
    5: ["100.10", "100.10", "200.15"],
    6: [0],
}


@pytest.fixture(scope="module")
def month_spends(spark):
    rows = [
        (customer_id, AS_OF, list(map(Decimal, spends)))
        for customer_id, spends in MONTHLY_SPEND_BY_CUSTOMER.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "customer_id bigint, score_date date, month_spends array<decimal(22,2)>",
    )


def test_raw_measures_count_positive_purchases_only(spark, tmp_path):
    transactions = [
        make_transaction(1, 100, 4),
        make_transaction(1, 150, 2),
        make_transaction(1, 0, 0),
        make_transaction(2, 50, 16),
        make_transaction(3, 0, 1),
    ]
    measures_df = rfm_raw(spark, write_inputs(tmp_path, transactions=transactions))
    assert collect_sorted_rows(measures_df) == [
        (1, days_ago(2), 2, 2, 250),
        (2, days_ago(16), 16, 1, 50),
    ]


def test_rfm_assigns_five_customers_to_distinct_quintiles(spark):
    buyers_df = create_small_dataframe(
        spark,
        [(n, AS_OF, 5 * n, 12 - 2 * n, 1200 - 200 * n) for n in range(1, 6)],
        RFM_SCHEMA,
    )
    scored_df = rfm.customer_rfm(buyers_df, rfm.compute_quintile_cuts(buyers_df))
    expected = [(n, str(6 - n) * 3, 3 * (6 - n)) for n in range(1, 6)]
    assert (
        collect_sorted_rows(scored_df, "customer_id", "rfm_score", "rfm_combined")
        == expected
    )


def test_segment_grid(spark):
    grid = {
        5: [
            "New Customer",
            "Potential Loyalist",
            "Potential Loyalist",
            "Loyal",
            "Champions",
        ],
        4: [
            "New Customer",
            "Potential Loyalist",
            "Potential Loyalist",
            "Loyal",
            "Loyal",
        ],
        3: ["Promising", "Promising", "At Risk", "Loyal", "Loyal"],
        2: ["Hibernating", "Hibernating", "At Risk", "Cannot Lose", "Cannot Lose"],
        1: ["Lost", "Hibernating", "At Risk", "Cannot Lose", "Cannot Lose"],
    }
    cells = [
        (r, f, name) for r, names in grid.items() for f, name in enumerate(names, 1)
    ]
    segments_df = create_small_dataframe(
        spark, cells, "r_score int, f_score int, name string"
    ).withColumn("name", rfm.segment())
    assert collect_sorted_rows(segments_df) == sorted(cells)


def test_consent_first_excludes_opted_out_buyers_from_ranking(spark, tmp_path):
    transactions = [
        make_transaction(customer_id, 10 * customer_id) for customer_id in (1, 2, 3)
    ]
    input_dir = write_inputs(
        tmp_path, customers=[{}, {}, {"opted_out": 1}], transactions=transactions
    )
    consent_first_rules = replace(
        DEFAULT_RULES, priority=PriorityRules(consent_first=True)
    )
    assert collect_sorted_rows(
        customer_rfm(spark, input_dir), "customer_id", "m_score"
    ) == [(1, 1), (2, 3), (3, 5)]
    assert collect_sorted_rows(
        customer_rfm(spark, input_dir, rules=consent_first_rules),
        "customer_id",
        "m_score",
    ) == [(1, 1), (2, 5)]


def test_approx_scores_are_consistent_with_exact_scores_and_boundaries_are_reusable(
    spark, odd_data, tmp_path
):
    approx_df = approx_rfm_scores(spark, odd_data, str(tmp_path))
    exact_df = customer_rfm(spark, odd_data)
    assert collect_sorted_rows(
        approx_df, "customer_id", *rfm.MEASURES
    ) == collect_sorted_rows(exact_df, "customer_id", *rfm.MEASURES)
    for measure, score in zip(rfm.MEASURES, ("r_score", "f_score", "m_score")):
        value_score_pairs = set(collect_sorted_rows(approx_df, measure, score))
        assert value_score_pairs <= set(collect_sorted_rows(exact_df, measure, score))
        assert len(value_score_pairs) == len(dict(value_score_pairs))

    warehouse = Warehouse(spark, str(tmp_path))
    next_week = days_ago(-7)
    new_customer_df = create_small_dataframe(
        spark, [(1, next_week, 0, 1, 10**9)], RFM_SCHEMA
    )
    assert warehouse.read("rfm_boundaries").count() == 12
    assert (
        rfm.customer_rfm(new_customer_df, load_rfm_boundaries(warehouse, next_week))
        .first()
        .rfm_score
        == "515"
    )


def test_velocity_compares_latest_active_month_with_prior_months(month_spends):
    assert collect_sorted_rows(
        velocity.customer_velocity(month_spends, DEFAULT_RULES).drop("score_date")
    ) == [
        (
            1,
            2000,
            Decimal("1133.33"),
            Decimal("121.11"),
            7.1563,
            "Strong Positive Anomaly",
            1.5,
            7,
        ),
        (2, Decimal("0.10"), Decimal("0.10"), 0, 0.0, "Normal", 1.0, 7),
        (3, 1500, None, None, 0.0, "Insufficient History", 1.0, 2),
        (4, 300, 200, 100, 1.0, "Normal", 1.15, 4),
        (
            5,
            Decimal("100.10"),
            Decimal("150.13"),
            Decimal("70.75"),
            -0.7071,
            "Normal",
            0.894,
            3,
        ),
    ]


def test_calendar_velocity_preserves_exact_ties(month_spends):
    columns = ["customer_id", "baseline_std", "velocity_z_score", "velocity_label"]
    assert collect_sorted_rows(
        velocity.compute_calendar_velocity(month_spends), *columns
    ) == [
        (1, Decimal("110.55"), 7.8393, "Strong Positive Anomaly"),
        (2, 0, None, "Stable Spender"),
        (3, 0, None, "Stable Spender"),
        (5, Decimal("50.03"), -1.0, "Normal"),
    ]


def test_baseline_requires_three_prior_months(month_spends):
    baselines_df = velocity.compute_spend_baseline(month_spends, DEFAULT_RULES)
    assert collect_sorted_rows(baselines_df, "customer_id", "months_in_baseline") == [
        (1, 6),
        (2, 6),
        (4, 4),
    ]


def test_velocity_weight_is_bounded_and_neutral_without_a_score(spark):
    scores_df = create_small_dataframe(
        spark, zip([0.0, 2.0, 10.0, -2.0, -5.0, None, float("nan")]), "z double"
    )
    weights = [
        weight
        for (weight,) in scores_df.select(
            velocity.velocity_weight("z", DEFAULT_RULES)
        ).collect()
    ]
    assert weights == [1.0, 1.3, 1.5, 0.7, 0.5, 1.0, 1.0]


@pytest.mark.parametrize(
    ("repeat_multipliers", "first"), [(True, (34.5, "MEDIUM")), (False, (60.0, "HIGH"))]
)
def test_priority_index_and_tier(spark, repeat_multipliers, first):
    cases = [
        ((40.0, "Champions", 15, 1.0, 0.5, 1.15), first),
        ((None, None, None, None, None, None), (9.0, "LOW")),
        ((0.0, "Champions", 15, 1.5, 1.0, 1.0), (67.5, "HIGH")),
        ((90.0, "Loyal", 12, 1.2, 1.0, 1.0), (100.0, "IMMEDIATE")),
        ((74.996, "Unheard Of", 3, None, 1.0, 1.0), (75.0, "IMMEDIATE")),
    ]
    schema = (
        "opportunity_score double, segment string, rfm_combined int,"
        " velocity_weight double, engagement_multiplier double, channel_multiplier double"
    )
    rules = replace(
        DEFAULT_RULES, priority=PriorityRules(repeat_multipliers=repeat_multipliers)
    )
    priority_df = priority.with_priority(
        create_small_dataframe(spark, [input_row for input_row, _ in cases], schema),
        rules,
    )
    assert [(row.priority_index, row.action_tier) for row in priority_df.collect()] == [
        expected for _, expected in cases
    ]
