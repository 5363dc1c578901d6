import json
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.jobs.campaigns import campaign_feedback_run, target_leads
from cardpulse.operators import campaigns
from cardpulse.operators.bootstrap import uplift_interval
from cardpulse.reports.campaigns import (
    conversion_attribution,
    uplift_bootstrap_interval,
)
from cardpulse.rules import DEFAULT_RULES, CampaignRules
from cardpulse.sources.feeds import read_feed
from cardpulse.sources.warehouse import Warehouse
from tests.builders import make_transaction, make_feed_df, write_inputs
from tests.support import collect_sorted_rows


def test_group_assignment_depends_only_on_seed_date_and_customer(spark):
    flagged_df = spark.range(20_000).selectExpr(
        "id AS customer_id",
        "DATE '2026-06-05' AS score_date",
        "'marriage' AS top_event",
        "'card' AS recommended_product",
    )

    def get_control_group(df, rules=DEFAULT_RULES) -> set:
        return set(
            collect_sorted_rows(
                campaigns.assign_groups(df, rules).where("group_type = 'control'"),
                "customer_id",
            )
        )

    control_group = get_control_group(flagged_df)
    reseeded_group = get_control_group(
        flagged_df, replace(DEFAULT_RULES, campaign=CampaignRules(seed=43))
    )
    assert len(control_group) == pytest.approx(4000, abs=200)
    assert get_control_group(flagged_df.where("customer_id < 500").repartition(3)) == {
        row for row in control_group if row[0] < 500
    }
    assert len(control_group & reseeded_group) == pytest.approx(800, abs=120)


def test_attribution_window_starts_day_after_offer_and_lasts_sixty_days(
    spark, tmp_path
):
    date_by_amount = {
        1: "2026-01-05",
        10: "2026-01-06",
        100: "2026-03-06",
        1000: "2026-03-07",
    }
    input_dir = write_inputs(
        tmp_path,
        transactions=[
            make_transaction(1, amount, category="WEDDING_VENUES", txn_date=txn_date)
            for amount, txn_date in date_by_amount.items()
        ],
        offer_conversions=[
            {},
            {"offer_sent_at": datetime(2026, 1, 6, 23)},
            {"top_event": None},
            {"customer_id": 2},
        ],
    )
    assert collect_sorted_rows(
        conversion_attribution(spark, input_dir),
        "conversion_id",
        *campaigns.OUTCOME_COLUMNS,
    ) == [
        (1, 1, date(2026, 1, 6), 1, 110),
        (2, 1, date(2026, 3, 6), 59, 1100),
        (3, 0, None, None, 0),
        (4, 0, None, None, 0),
    ]


def test_metrics_handle_zero_denominators(spark):
    offers = make_feed_df(spark, "offer_conversions", [{"converted": 1}, {}])
    assert campaigns.ab_uplift(offers, DEFAULT_RULES).first()[1:] == (
        2,
        1,
        0,
        0,
        0.5,
        0,
        0,
        35000,
        43750,
    )
    assert collect_sorted_rows(
        campaigns.compute_ab_significance(offers), "z_score", "is_significant"
    ) == [(None, False)]
    assert collect_sorted_rows(
        campaigns.executive_kpis(offers.limit(0), DEFAULT_RULES)
    ) == [(0, 0, 0, 0, 0)]


def test_precision_target_is_inclusive(spark):
    offers = make_feed_df(
        spark, "offer_conversions", [{"converted": int(n < 13)} for n in range(20)]
    )
    meets_target = dict(
        collect_sorted_rows(
            campaigns.event_precision(offers, DEFAULT_RULES),
            "top_event",
            "meets_target",
        )
    )
    assert meets_target == {
        name: name == "marriage" for name in DEFAULT_RULES.event_names
    }


def test_bootstrap_matches_customer_level_resampling(spark, odd_data):
    offers = read_feed(spark, odd_data, "offer_conversions")
    counts = (
        offers.groupBy("top_event", "customer_id")
        .agg(*campaigns.group_counts())
        .toPandas()
    )
    intervals = collect_sorted_rows(uplift_bootstrap_interval(spark, odd_data))
    assert {row[0] for row in intervals} == set(counts.top_event.dropna())
    assert intervals == collect_sorted_rows(
        uplift_interval(offers.orderBy(F.desc("conversion_id")).repartition(5))
    )

    for event, n_customers, uplift, ci_lower, ci_upper in intervals:
        event_counts = counts[counts.top_event == event].iloc[:, 2:].to_numpy()
        weights = np.vstack(
            [
                np.ones(len(event_counts)),
                np.random.default_rng(0).poisson(1, (40_000, len(event_counts))),
            ]
        )
        totals = weights @ event_counts
        treatment_rates, control_rates = (
            totals[:, n + 1] / np.maximum(totals[:, n], 1) for n in (0, 2)
        )
        uplifts = np.divide(
            treatment_rates - control_rates,
            control_rates,
            out=np.zeros(len(control_rates)),
            where=control_rates > 0,
        )
        bounds = np.percentile(uplifts, [0.5, 5, 95, 99.5]) + [-1e-9, 1e-9, -1e-9, 1e-9]
        assert (n_customers, uplift) == (len(event_counts), pytest.approx(uplifts[0]))
        assert bounds[0] <= ci_lower <= bounds[1] and bounds[2] <= ci_upper <= bounds[3]


def test_feedback_overwrites_only_its_score_date_and_assigns_new_ids(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        customers=[{}, {}],
        transactions=[
            *[make_transaction(n, 9, 70, "UNIVERSITY_FEES") for n in (1, 2)],
            make_transaction(2, 5, 1, "TEST_PREP"),
        ],
        offer_conversions=[
            {"conversion_id": 40},
            {"conversion_id": 90, "score_date": date(2026, 4, 5)},
        ],
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        campaign_feedback_run(spark, input_dir, output_dir)
        stored_df = Warehouse(spark, output_dir).read("offer_conversions")
        assert collect_sorted_rows(
            stored_df,
            "conversion_id",
            "customer_id",
            "score_date",
            "conversion_window_days",
        ) == [
            (40, 1, date(2026, 1, 5), None),
            (41, 1, date(2026, 4, 5), None),
            (42, 2, date(2026, 4, 5), 60),
        ]
    assert json.loads(
        (tmp_path / "out/reports/campaign/2026-04-05.json").read_text()
    ).keys() == {"precision", "uplift"}


def test_leads_are_exported_by_event(spark, tmp_path):
    transactions = [make_transaction(n, 9, 1, "UNIVERSITY_FEES") for n in (1, 2)] + [
        make_transaction(3, 90000, 1, "WEDDING_VENUES")
    ]
    input_dir = write_inputs(
        tmp_path / "in", customers=[{}] * 3, transactions=transactions
    )
    leads = target_leads(spark, input_dir, str(tmp_path), events=["higher_education"])
    partition_dir = tmp_path / "leads/2026-06-05/top_event=higher_education"
    for df in (
        leads,
        spark.read.csv(str(partition_dir), header=True, inferSchema=True),
    ):
        assert collect_sorted_rows(df, "customer_id", "lead_rank") == [(1, 1), (2, 2)]
