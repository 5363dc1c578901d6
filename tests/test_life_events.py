from collections import Counter
from datetime import date

import pytest

from cardpulse.operators.arbitration import arbitrate, latest_signal_column
from cardpulse.operators.features import signal_columns
from cardpulse.operators.life_events import build_evidence_trail, with_event_scores
from cardpulse.rules import DEFAULT_RULES
from cardpulse.sources.scratch import create_small_dataframe
from tests.builders import AS_OF

SCORE_CASES = [
    ("home_purchase", 0, []),
    ("home_purchase", 100, [60000, 35000, 3, 1, 0.45]),
    ("home_purchase", 25, [25000, 0, 1, 0, 0.10]),
    ("home_purchase", 0, [0, 0, 0, 0, 0.30]),
    ("relocation", 100, [25000, 1, 4, 0.50]),
    ("relocation", 32.5, [10000, 0, 2, 0.20]),
    ("relocation", 0, [0, 0, 1, 0]),
    ("marriage", 100, [45000, 85000, 0.40]),
    ("marriage", 55, [20000, 40000, 0.3001]),
    ("new_child", 100, [1, 20000, 1, 0.35]),
    ("higher_education", 100, [1, 12000, 0.32]),
]

MAY, JUNE = date(2026, 5, 10), date(2026, 6, 1)

# Scores and latest signal dates for home purchase, relocation and marriage.
ARBITRATION_CASES = {
    "nobody qualifies": ([(50, MAY), (64.99, MAY)], None, None, 0),
    "exactly at the threshold": ([(70, None), (50, JUNE)], "home_purchase", "only", 0),
    "clear lead": ([(85, MAY), (68, JUNE)], "home_purchase", "gap", 1),
    "a lead of 15 is not enough": ([(85, MAY), (70, JUNE)], "relocation", "recency", 1),
    "any date beats none": ([(75, None), (70, MAY)], "relocation", "recency", 1),
    "same date": ([(72, JUNE), (75, JUNE)], "home_purchase", "priority", 1),
    "no dates at all": (
        [(0, None), (75, None), (72.25, None)],
        "marriage",
        "priority",
        1,
    ),
    "a date tie reopens the whole group": (
        [(70, MAY), (80, JUNE), (78, JUNE)],
        "home_purchase",
        "priority",
        1,
    ),
    "a distant event is out of it": (
        [(70, JUNE), (95, MAY), (90, MAY)],
        "marriage",
        "priority",
        1,
    ),
}


@pytest.fixture(scope="module")
def signals(spark):
    columns = signal_columns(DEFAULT_RULES)
    events = {event.name: event for event in DEFAULT_RULES.events}
    rows = []
    for customer_id, (event, _, values) in enumerate(SCORE_CASES):
        feature_values = {
            signal.feature: value
            for signal, value in zip(events[event].signals, values)
        }
        rows.append((customer_id, AS_OF, *map(feature_values.get, columns)))
    return create_small_dataframe(
        spark,
        rows,
        f"customer_id int, score_date date, {' double, '.join(columns)} double",
    )


@pytest.fixture(scope="module")
def decisions(spark):
    columns_ddl = ", ".join(
        f"{event.score_column} double, {latest_signal_column(event)} date"
        for event in DEFAULT_RULES.events
    )
    rows = [
        (
            name,
            *[
                value
                for pair in [*events, *[(0, None)] * (5 - len(events))]
                for value in pair
            ],
        )
        for name, (events, *_) in ARBITRATION_CASES.items()
    ]
    decisions_df = arbitrate(
        create_small_dataframe(spark, rows, f"name string, {columns_ddl}"),
        DEFAULT_RULES,
    )
    return {row.name: row for row in decisions_df.collect()}


def test_event_scores(signals):
    rows = sorted(with_event_scores(signals, DEFAULT_RULES).collect())
    score_columns = dict(zip(DEFAULT_RULES.event_names, DEFAULT_RULES.score_columns))
    assert [
        row[score_columns[event]] for row, (event, _, _) in zip(rows, SCORE_CASES)
    ] == [case[1] for case in SCORE_CASES]


def test_evidence_points_sum_to_event_scores(signals):
    points = Counter()
    for row in build_evidence_trail(signals, DEFAULT_RULES).collect():
        assert 0 < row.points <= row.max_points
        points[row.customer_id, row.life_event] += row.points
    assert [
        points[customer_id, case[0]] for customer_id, case in enumerate(SCORE_CASES)
    ] == [case[1] for case in SCORE_CASES]


@pytest.mark.parametrize("name", ARBITRATION_CASES)
def test_arbitration(decisions, name):
    row = decisions[name]
    assert (row.top_event, row.decided_by, row.conflict_flag) == ARBITRATION_CASES[
        name
    ][1:]
    assert (
        (row.recommended_product is None)
        == (row.arbitration_reason is None)
        == (row.top_event is None)
    )


def test_arbitration_reason_includes_rule_and_compared_values(decisions):
    names = ["clear lead", "any date beats none", "no dates at all"]
    assert [decisions[name].arbitration_reason for name in names] == [
        "Score gap rule: home_purchase (85.0) is more than 15 points ahead of relocation (68.0)",
        "Recency rule: the last purchase for relocation (2026-05-10) came after that for home_purchase ()",
        "Business priority rule: marriage goes first among relocation (75.0), marriage (72.2)",
    ]
