import random
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import engagement, funnel, moving_average
from cardpulse.operators.purchases import with_score_dates
from cardpulse.reports.engagement import approx_campaign_reach, engagement_events
from cardpulse.rules import DEFAULT_RULES
from cardpulse.sources.scratch import materialize, create_small_dataframe
from tests.builders import AS_OF, NOON, make_feed_df
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "customer_id bigint, offer_category string, channel string, event_time timestamp_ntz, event_value int"


def multipliers(spark, events):
    dated_events_df = with_score_dates(
        create_small_dataframe(spark, events, SCHEMA), [AS_OF]
    )
    return engagement.compute_multipliers(
        engagement.summarise_engagement(dated_events_df, DEFAULT_RULES), DEFAULT_RULES
    )


@pytest.fixture(params=["whole", "in chunks"])
def either_fold(request, monkeypatch):
    if request.param == "in chunks":
        monkeypatch.setattr(engagement, "find_large_keys", lambda *_: F.lit(True))


def reference_ewma(values, smoothing: float = 0.5) -> float:
    return reduce(lambda acc, x: smoothing * x + (1 - smoothing) * acc, values, 0.0)


def test_non_skewed_customers_require_one_shuffle(spark):
    result_df = multipliers(
        spark, [(1, "home", "app", NOON, 2), (2, "home", "app", NOON, 1)]
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_skewed_customer_events_are_never_collected_into_one_row(spark, monkeypatch):
    chunk_dfs = []
    original_joined = moving_average._joined

    def spy_joined(*args):
        chunk_dfs.append(materialize(original_joined(*args)))
        return chunk_dfs[-1]

    monkeypatch.setattr(moving_average, "_joined", spy_joined)
    events_df = spark.range(1_000_002).selectExpr(
        "if(id < 1000000, 7, 8) AS customer_id",
        "'home' AS offer_category",
        "if(id % 2 = 0, 'email', 'app') AS channel",
        "TIMESTAMP_NTZ '2026-05-01' + make_dt_interval(0, 0, 0, 2 * id) AS event_time",
        "1 + id % 2 AS event_value",
    )
    summary_df = engagement.summarise_engagement(
        with_score_dates(events_df, [AS_OF]), DEFAULT_RULES
    )
    result_df = summary_df.selectExpr(
        "customer_id", "event_counts[0]", "ewmas[0]", "distinct_channels_30d"
    )
    assert collect_sorted_rows(result_df) == [
        (7, 1_000_000, reference_ewma([1, 2] * 500_000), 2),
        (8, 2, 1.25, 2),
    ]
    max_hourly_steps, max_weekly_steps, max_final_steps = (
        df.selectExpr("max(size(steps))").first()[0] for df in chunk_dfs
    )
    assert (
        max_hourly_steps == 1_800
        and max_weekly_steps < 25_000
        and max_final_steps < 400
    )


@pytest.mark.parametrize(
    ("smoothing", "values"),
    [(0.5, (1, 2)), (0.1, (1, 3)), (0.5, (0, 2)), (0.7, (-1, 1))],
)
def test_chunked_ewma_is_exact_when_chunks_depend_on_initial_state(
    spark, smoothing, values
):
    # The EWMA of a repeating pattern can converge to cycles that differ in the last bit, depending on initial state.
    rng = random.Random(4)
    start_time = datetime(2026, 3, 1)
    histories = [
        rng.choices(values, k=60) + rng.choices(values, k=2 + key % 5) * 300
        for key in range(40)
    ]
    rows = [
        (key, start_time + timedelta(seconds=step * (3, 2_000)[key % 2]), float(value))
        for key, history in enumerate(histories)
        for step, value in enumerate(history)
    ]
    events_df = create_small_dataframe(
        spark, rows, "key int, time timestamp_ntz, value double"
    )
    result_df = moving_average.ExponentialMovingAverage(smoothing, values).in_chunks(
        events_df, ["key"]
    )
    assert collect_sorted_rows(result_df) == [
        (key, len(history), reference_ewma(history, smoothing))
        for key, history in enumerate(histories)
    ]


def test_ewma_and_multiplier_for_known_sequences(spark):
    sequences = [[1, 2], [1, 2, 1, 1], [2] * 10, [1] * 70 + [2, 2, 1, 1]]
    events = [
        (
            customer_id,
            "home",
            "app",
            NOON - timedelta(hours=7 * (len(values) - step)),
            value,
        )
        for customer_id, values in enumerate(sequences)
        for step, value in enumerate(values)
    ]
    home_df = multipliers(spark, events).filter("offer_category = 'home'")
    assert collect_sorted_rows(home_df, "customer_id", "ewma", "multiplier") == [
        (0, 1.25, 1.75),
        (1, 1.0625, 1.562),
        (2, 2 - 2 / 1024, 2.0),
        (3, 1.1875, 1.688),
    ]


@pytest.mark.parametrize("smoothing", [0.5, 0.3])
def test_ewma_of_long_histories_matches_reference_exactly(
    spark, smoothing, either_fold
):
    rng = random.Random(2)
    sequences = [
        [1, 2, *[1] * 49, 2, 1, 1, 1],
        [1, 2] * 100,
        [2] * 3_000 + [1] * 3_000 + [2],
    ]
    for _ in range(300):
        runs = [
            [rng.choice([1, 2])] * rng.choice([1, 1, 2, 45, 49, 52]) for _ in range(30)
        ]
        sequences.append(
            [value for run in runs for value in run][: rng.randint(50, 200)]
        )
    events = []
    for customer_id, values in enumerate(sequences):
        # Consecutive equal values are at most one second apart; differing values are seconds or hours apart.
        event_time = NOON - timedelta(days=300)
        gap = timedelta(seconds=rng.choice([1, 30_000]))
        for previous_value, value in zip([None, *values], values):
            event_time += (
                timedelta(seconds=customer_id % 2) if value == previous_value else gap
            )
            events.append((customer_id, "home", "app", event_time, value))

    rules = replace(
        DEFAULT_RULES, engagement=replace(DEFAULT_RULES.engagement, smoothing=smoothing)
    )
    summary_df = engagement.summarise_engagement(
        with_score_dates(create_small_dataframe(spark, events[::-1], SCHEMA), [AS_OF]),
        rules,
    )
    home_rows = collect_sorted_rows(
        engagement.compute_multipliers(summary_df, rules).filter(
            "offer_category = 'home'"
        )
    )
    expected_ewmas = [reference_ewma(values, smoothing) for values in sequences]
    assert [row[3:5] for row in home_rows] == list(
        zip(map(len, sequences), expected_ewmas)
    )
    assert smoothing != 0.5 or home_rows[0][5] == 1.562


def test_multipliers_match_reference_with_mixed_categories_channels_and_tied_timestamps(
    spark, either_fold
):
    rng = random.Random(5)
    events = [
        (
            rng.choice([1, rng.randrange(2, 150)]),
            rng.choice(["home", "travel", "Travel", None]),
            rng.choice(["app", "web", "sms", "kiosk", None]),
            NOON
            - timedelta(
                days=rng.choice([-1, 0, 1, 30, 31, 200]), seconds=rng.randrange(3)
            ),
            rng.choice([1, 2]),
        )
        for _ in range(4000)
    ]
    expected = []
    for customer_id in {event[0] for event in events if event[3] <= NOON}:
        customer_events = sorted(
            (e for e in events if e[0] == customer_id and e[3] <= NOON),
            key=lambda event: event[3:],
        )
        channels = {
            channel
            for _, _, channel, event_time, _ in customer_events
            if channel and (NOON - event_time).days <= 30
        }
        for offer_category in DEFAULT_RULES.offer_categories:
            values = [
                value
                for _, category, _, _, value in customer_events
                if category == offer_category
            ]
            ewma = reduce(lambda acc, x: 0.5 * x + 0.5 * acc, values, 0.0)
            channel_multiplier = [1.0, 1.15, 1.3, 1.45][min(len(channels), 3)]
            expected.append(
                (
                    customer_id,
                    AS_OF,
                    offer_category,
                    len(values),
                    ewma,
                    round(min(0.5 + ewma, 2), 3),
                    channel_multiplier,
                )
            )
    assert_same_rows(multipliers(spark, events), expected)


def test_channel_window_spans_midnight_to_end_of_score_date(spark):
    window_bounds = [datetime(2026, 5, 6), datetime(2026, 6, 6)]
    timestamps = [
        bound - timedelta(seconds=offset)
        for bound in window_bounds
        for offset in (1, 0)
    ]
    events = [
        (1, None, f"channel {i}", event_time, 2)
        for i, event_time in enumerate(timestamps)
    ] + [(2, None, None, NOON, 2)]
    diversity_df = engagement.channel_diversity(
        with_score_dates(create_small_dataframe(spark, events, SCHEMA), [AS_OF]),
        DEFAULT_RULES,
    )
    assert collect_sorted_rows(diversity_df.drop("score_date")) == [
        (1, 2, 1.3),
        (2, 0, 1.0),
    ]


def test_opportunity_score(spark):
    home_only_ewmas = [2.0, 0.0, 0.0, 0.0, 0.0]
    cases = [
        (1, "relocation", 65.0, home_only_ewmas, 2),
        (2, "home_purchase", 70.0, home_only_ewmas, 5),
        (3, "marriage", 61.0, None, None),
        (4, None, None, home_only_ewmas, 3),
    ]
    schema = "id int, top_event string, top_score double, ewmas array<double>, distinct_channels_30d bigint"
    score_exprs = [f"0D AS {name}" for name in DEFAULT_RULES.score_columns]
    input_df = create_small_dataframe(spark, cases, schema).selectExpr(
        "*", *score_exprs
    )
    scored_df = engagement.with_opportunity_score(input_df, DEFAULT_RULES)
    assert collect_sorted_rows(
        scored_df,
        "id",
        "engagement_multiplier",
        "channel_multiplier",
        "opportunity_score",
    ) == [
        (1, 0.5, 1.3, 42.2),
        (2, 2.0, 1.45, 100.0),
        (3, 0.5, 1.0, 30.5),
        (4, 1.0, 1.0, 0.0),
    ]


def test_click_attribution_matches_brute_force(spark):
    rng = random.Random(9)

    def make_event(time_column: str) -> dict:
        event_time = NOON + timedelta(
            seconds=300 * rng.randrange(40) + rng.randrange(2)
        )
        return {
            "customer_id": rng.choice([1, 1, 2, None]),
            "offer_category": rng.choice(["home", "home", None]),
            "channel": rng.choice(["app", "APP", "web"]),
            time_column: rng.choice([event_time] * 20 + [None]),
        }

    def get_join_key(row: dict) -> tuple:
        return row["customer_id"], row["offer_category"], row["channel"].lower()

    views = [make_event("viewed_at") for _ in range(200)]
    clicks = [make_event("clicked_at") for _ in range(400)]
    expected = []
    for click_id, click in enumerate(clicks, 1):
        candidates = [
            ((click["clicked_at"] - view["viewed_at"]).total_seconds(), -view_id)
            for view_id, view in enumerate(views, 1)
            if get_join_key(view) == get_join_key(click)
            and None not in (*view.values(), *click.values())
        ]
        gap, negated_view_id = min(
            [pair for pair in candidates if 0 <= pair[0] <= 600], default=(None, None)
        )
        expected.append((click_id, negated_view_id and -negated_view_id, gap))
    event_dfs = make_feed_df(spark, "campaign_clicks", clicks), make_feed_df(
        spark, "offer_views", views
    )
    attributed_df = funnel.attribute_clicks(*event_dfs)
    assert {0, 600, None} <= {gap for _, _, gap in expected}
    assert (
        collect_sorted_rows(attributed_df, "click_id", "view_id", "seconds_to_click")
        == expected
    )


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, odd_data):
    customers_by_category_day = defaultdict(list)
    for row in (
        engagement_events(spark, odd_data)
        .filter("offer_category IS NOT NULL")
        .collect()
    ):
        customers_by_category_day[row.offer_category, row.event_time.date()].append(
            row.customer_id
        )
    reach_rows = approx_campaign_reach(spark, odd_data).collect()
    assert {(row[0], row[1]): row.event_count for row in reach_rows} == {
        key: len(ids) for key, ids in customers_by_category_day.items()
    }
    for category, day, _, daily_reach, reach_30d in reach_rows:
        window_customers = {
            customer_id
            for offset in range(31)
            for customer_id in customers_by_category_day.get(
                (category, day - timedelta(offset)), []
            )
        }
        assert daily_reach == pytest.approx(
            len(set(customers_by_category_day[category, day])), rel=0.03
        )
        assert reach_30d == pytest.approx(len(window_customers), rel=0.03)


def test_high_cardinality_reach_is_accurate_and_independent_of_row_order(spark):
    events_df = spark.range(200_000).selectExpr(
        "'home' AS offer_category",
        "id % 50001 AS customer_id",
        "date_add(DATE '2026-01-01', int(id % 4)) AS event_time",
    )
    reach_rows = collect_sorted_rows(
        funnel.estimate_campaign_reach(events_df.coalesce(1))
    )
    assert reach_rows == collect_sorted_rows(
        funnel.estimate_campaign_reach(events_df.repartition(7))
    )
    assert reach_rows[-1][-1] == pytest.approx(50001, rel=0.03)
