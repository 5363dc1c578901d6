import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardpulse.learning import recalibration, scorecard
from cardpulse.learning.calibration import fit_isotonic_rates
from cardpulse.learning.clusters import rfm_clusters
from cardpulse.learning.lifetime_value import customer_lifetime_value
from cardpulse.learning.offers import ALL_DAYS, scored_offers
from cardpulse.learning.propensity import conversion_propensity_model, offer_click_model
from cardpulse.learning.weights import signal_weight_tuning, build_weight_grid
from cardpulse.operators.arbitration import arbitrate
from cardpulse.operators.life_events import with_event_scores
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.plans.scoring import Part
from cardpulse.rules import DEFAULT_RULES
from cardpulse.sources.scratch import materialize
from cardpulse.sources.warehouse import load_rules
from cardpulse.sql_definitions import get_sql
from tests.builders import make_transaction, days_ago, write_inputs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)).filter(any), max_size=12)
)
def test_isotonic_rates_match_min_max_formula(outcomes):
    counts = [(misses + hits, hits) for misses, hits in outcomes]

    def pooled_rate(start: int, end: int) -> float:
        trials, successes = map(sum, zip(*counts[start : end + 1]))
        return successes / trials

    size = len(counts)
    expected = [
        max(min(pooled_rate(a, b) for b in range(i, size)) for a in range(i + 1))
        for i in range(size)
    ]
    assert fit_isotonic_rates(counts) == expected


def test_weight_grid_contains_each_positive_combination_once():
    grid = build_weight_grid(5, 5)
    assert len({tuple(weights) for weights in grid}) == len(grid) == 3876
    assert grid.min() == 5 and set(grid.sum(axis=1)) == {100}


def test_tuned_weights_are_optimal_and_stored_as_rules(spark, odd_data, tmp_path):
    result = signal_weight_tuning(spark, odd_data, str(tmp_path)).toPandas()
    offers = query_to_pandas(get_sql("scored_offers"), odd_data)
    for event in load_rules(spark, str(tmp_path / "rules/tuned.json")).events:
        event_offers = offers[offers.life_event == event.name]
        reported = result[result.life_event == event.name]
        weights = np.array([signal.weight for signal in event.signals])
        strengths = np.stack(event_offers.strengths)
        residuals = strengths @ weights / 100 - event_offers.converted.to_numpy()
        assert weights.tolist() == reported.tuned_weight.tolist()
        assert weights.min() >= 0 and weights.sum() == pytest.approx(100)
        assert reported.tuned_loss.iloc[0] == pytest.approx(np.mean(residuals**2))
        # At the optimum, moving weight to any other signal cannot lower the loss.
        gradient = strengths.T @ residuals / len(event_offers)
        assert gradient @ weights / 100 == pytest.approx(gradient.min(), abs=1e-9)


def test_rfm_clusters_match_in_memory_k_means(spark, medium_data, tmp_path):
    rfm = query_to_pandas(get_sql("customer_rfm"), medium_data)
    points = np.log(
        np.column_stack(
            [1 + rfm.recency_days, rfm.frequency, rfm.monetary.astype(float)]
        )
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    names = np.unique(rfm.segment)
    assignments = rfm.segment.to_numpy()
    centroids = np.zeros((len(names), 3))
    for _ in range(20):
        for i, name in enumerate(names):
            centroids[i] = (
                points[assignments == name].mean(axis=0)
                if name in assignments
                else centroids[i]
            )
        assignments = names[
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        ]

    result = rfm_clusters(spark, medium_data, str(tmp_path))
    assert collect_sorted_rows(result) == sorted(
        zip(rfm.customer_id, rfm.segment, assignments)
    )
    assert spark.read.parquet(str(tmp_path / "rfm_cluster_centres")).where(
        "iterations <= 20"
    ).count() == len(names)


def test_identical_customers_are_assigned_to_first_cluster_by_name(spark, tmp_path):
    result = rfm_clusters(
        spark,
        write_inputs(
            tmp_path, transactions=[make_transaction(n, "0.10", 3) for n in range(7)]
        ),
    )
    assert set(collect_sorted_rows(result, "cluster_name")) == {
        min(collect_sorted_rows(result, "segment"))
    }


@pytest.mark.parametrize(
    ("model", "name", "outcome", "least_auc", "rate_gap"),
    [
        (conversion_propensity_model, "conversion_propensity", "converted", 0.72, 0.04),
        (offer_click_model, "offer_click", "was_clicked", 0.64, 0.06),
    ],
)
def test_models_predict_held_out_rows(
    spark, large_data, tmp_path, model, name, outcome, least_auc, rate_gap
):
    predictions = model(spark, large_data, str(tmp_path)).toPandas()
    measured_auc = auc(predictions[outcome], predictions.probability)
    assert predictions.probability.between(0, 1).all()
    assert measured_auc >= least_auc
    assert predictions.probability.mean() == pytest.approx(
        predictions[outcome].mean(), abs=rate_gap
    )
    report = json.loads((tmp_path / f"reports/models/{name}.json").read_text())
    assert report["held_out"]["auc"] == pytest.approx(measured_auc, abs=0.001)


@pytest.mark.parametrize(
    ("model", "dataset", "time_column", "cutoff", "forged"),
    [
        (
            conversion_propensity_model,
            "offer_conversions",
            "score_date",
            date(2026, 2, 1),
            {"converted": 1},
        ),
        (
            offer_click_model,
            "offer_views_raw",
            "viewed_at",
            datetime(2026, 5, 1),
            {"was_clicked": "1"},
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_data, tmp_path, model, dataset, time_column, cutoff, forged
):
    for path in Path(odd_data).glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem == dataset:
            rows = [
                {**row, **forged} if (row[time_column] or cutoff) >= cutoff else row
                for row in table.to_pylist()
            ]
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, tmp_path / path.name)
    folders = (odd_data, str(tmp_path))
    baseline, perturbed = (
        collect_sorted_rows(model(spark, folder), "customer_id", "probability")
        for folder in folders
    )
    assert baseline and baseline == perturbed


def test_scorecard_fits_one_effect_per_level_of_high_cardinality_feature(spark):
    # The click rate is 90% for even placements and 10% for odd ones.
    clicked_expr = "int((id div 1000 % 10 = 0) = (id % 2 = 1)) AS clicked"
    views = spark.range(30_000).selectExpr(
        "concat('slot-', id % 1000) AS placement", clicked_expr, "0 AS age"
    )
    effects = scorecard.fit(views, "clicked", ["age"], ["placement"])
    test_df = spark.range(1_001).selectExpr(
        "id", "concat('slot-', id) AS placement", "0 AS age"
    )
    *seen, unseen = [
        probability
        for _, probability in collect_sorted_rows(
            scorecard.predict(test_df, effects), "id", "probability"
        )
    ]
    assert effects.where("input = 'placement'").count() == 1_000
    assert (
        min(seen[::2]) > 0.7
        and max(seen[1::2]) < 0.3
        and unseen == pytest.approx(0.5, abs=0.01)
    )


@pytest.mark.parametrize("limit", ["MAX_LEVELS", "MAX_LEVEL_BYTES"])
def test_scorecard_rejects_levels_exceeding_driver_limits(spark, monkeypatch, limit):
    monkeypatch.setattr(scorecard, limit, 99)
    views = spark.range(100).selectExpr("string(id) AS placement", "id % 2 AS clicked")
    with pytest.raises(ValueError, match="placement have 100 levels"):
        scorecard.fit(views, "clicked", [], ["placement"])


def test_recalibration_without_training_trials_keeps_rules_and_reports_test_gains(
    spark, tmp_path
):
    offer = {
        "score_date": days_ago(10),
        "offered_event": "higher_education",
        "top_event": "higher_education",
    }
    trials = [
        {**offer, "converted": 1},
        offer,
        offer,
        {"score_date": days_ago(10), "converted": 1},
    ]
    invalid_overrides = [
        {"offered_event": "Marriage"},
        {"customer_id": None},
        {"score_date": days_ago(30)},
    ]
    trials += [{**offer, **override} for override in invalid_overrides]
    purchases = [make_transaction(1, 5, 20, "UNIVERSITY_FEES")]
    inputs = write_inputs(
        tmp_path, transactions=purchases, offer_trials=trials, offer_conversions=[offer]
    )
    result = recalibration.rule_recalibration(
        spark, inputs, generations=1, population=2
    ).collect()
    assert {row[6:] for row in result} == {(0, 4, 0, 0, 0.25, 0.25, -0.25, -0.25)}
    assert [row[1:6] for row in result if row.life_event == "higher_education"] == [
        ("university_fee_flag", 65, None, 55, 5),
        ("test_prep_spend_90d", 25, 10_000, 55, 5),
        ("spend_growth_3m", 10, None, 55, 5),
    ]


def test_evolved_rules_are_independent_of_row_order_and_held_out_labels(
    spark, odd_data, tmp_path
):
    for path in Path(odd_data).glob("*.parquet"):
        table = pq.read_table(path)[::-1]
        if path.stem in ("offer_trials", "offer_conversions"):
            cutoff = date(2026, 2, 1) if path.stem == "offer_trials" else date.min
            rows = [
                {**row, "converted": 1} if row["score_date"] >= cutoff else row
                for row in table.to_pylist()
            ]
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, tmp_path / path.name)
    runs = [
        recalibration.rule_recalibration(spark, folder, generations=3)
        for folder in (odd_data, str(tmp_path))
    ]
    baseline, perturbed = (collect_sorted_rows(run, *run.columns[:10]) for run in runs)
    assert baseline == perturbed and baseline[0][9] > baseline[0][8]


def test_array_replay_matches_dataframe_scoring(spark, medium_data):
    offers = materialize(
        scored_offers(
            CleanedFeeds(spark, medium_data, ALL_DAYS), DEFAULT_RULES, Part.EVENTS
        )
    )
    low_threshold_events = [
        replace(event, threshold=20, priority=-event.priority)
        for event in DEFAULT_RULES.events
    ]
    candidates = [
        DEFAULT_RULES,
        replace(DEFAULT_RULES, events=tuple(low_threshold_events)).with_weights(
            {"marriage": [70, 5, 25]}
        ),
    ]
    expected = [
        arbitrate(with_event_scores(offers, rules), rules)
        .selectExpr(
            "count_if(top_event = life_event)",
            "count_if(top_event = life_event AND converted = 1)",
        )
        .first()
        for rules in candidates
    ]
    assert (
        recalibration.evaluate_candidates(
            recalibration.build_replay_cases(offers, DEFAULT_RULES), candidates
        )
        == expected
    )


def test_evolved_rules_improve_gain_on_held_out_trials(spark, large_data, tmp_path):
    row = recalibration.rule_recalibration(spark, large_data, str(tmp_path)).first()
    assert row.tuned_train_gain >= 1.2 * row.current_train_gain > 0
    assert row.tuned_test_gain >= 1.1 * row.current_test_gain > 0
    events = load_rules(spark, str(tmp_path / "rules/evolved.json")).events
    assert {sum(signal.weight for signal in event.signals) for event in events} == {100}
    assert sorted(event.priority for event in events) == [1, 2, 3, 4, 5]


def test_lifetime_value_backtest_predicts_next_year_spend(spark, large_data, tmp_path):
    forecasts = customer_lifetime_value(spark, large_data, str(tmp_path)).toPandas()
    backtest = forecasts[forecasts.prior_spend > 0].astype(
        {"prior_spend": float, "actual_spend": float}
    )

    def trimmed_abs_sum(values: pd.Series) -> float:
        return values.abs().nsmallest(len(values) - len(values) // 100).sum()

    correlation = backtest.backtest_spend.rank().corr(backtest.actual_spend.rank())
    error = trimmed_abs_sum(backtest.backtest_spend - backtest.actual_spend)
    assert correlation >= 0.38 and error <= 0.95 * trimmed_abs_sum(
        backtest.prior_spend - backtest.actual_spend
    )
    assert trimmed_abs_sum(backtest.backtest_spend) == pytest.approx(
        trimmed_abs_sum(backtest.actual_spend), rel=0.25
    )
    assert (
        np.isfinite(forecasts.predicted_spend).all()
        and forecasts.predicted_spend.min() >= 0
    )
    reported = json.loads(
        (tmp_path / "reports/models/spend_forecast.json").read_text()
    )["held_out"]["backtest_spend"]
    assert (reported["rank_correlation"], reported["absolute_error"]) == pytest.approx(
        (correlation, error), rel=0.01
    )


def test_lifetime_value_facts_match_sql_and_backtest_has_no_lookahead(spark, odd_data):
    ltv_df = customer_lifetime_value(spark, odd_data)
    facts_df = ltv_df.drop("backtest_spend", "predicted_spend", "lifetime_value")
    assert_matches_sql(facts_df, get_sql("customer_value_facts"), odd_data)
    prior_year_df = customer_lifetime_value(spark, odd_data, as_of=days_ago(365))
    assert_same_rows(
        prior_year_df.select("customer_id", "predicted_spend"),
        ltv_df["customer_id", "backtest_spend"],
    )


def test_lifetime_value_reflects_sustained_high_spend_and_is_robust_to_outliers(
    spark, tmp_path
):
    amounts = {customer: 5_000 if customer == 1 else 100 for customer in range(1, 301)}
    transactions = [
        make_transaction(customer, amounts[customer], days)
        for customer in amounts
        for days in range(0, 400, 10)
    ]
    outliers = [
        make_transaction(customer, "9999999999.99", days)
        for customer, days in [(2, 5), (3, 375), (301, 5)]
    ]
    inputs = write_inputs(
        tmp_path,
        customers=[{}] * 302,
        transactions=outliers,
        transaction_history=transactions,
    )
    high_spender_ltv, *other_ltvs = dict(
        collect_sorted_rows(
            customer_lifetime_value(spark, inputs), "customer_id", "lifetime_value"
        )
    ).values()
    assert high_spender_ltv > 25 * max(other_ltvs) and other_ltvs[:3] == pytest.approx(
        [3_700] * 3, rel=0.05
    )


def test_forecast_falls_back_to_last_year_spend_without_earlier_history(
    spark, tmp_path
):
    inputs = write_inputs(
        tmp_path,
        customers=[{}, {}],
        transactions=[make_transaction(1, 100, days) for days in (1, 200)],
    )
    ltv_by_customer = dict(
        collect_sorted_rows(
            customer_lifetime_value(spark, inputs), "customer_id", "lifetime_value"
        )
    )
    assert ltv_by_customer == pytest.approx({1: 200, 2: 0})
