"""Test reports against hand-calculated results for three small synthetic issuer datasets.

Customers with transactions in SCORING_FEEDS, where ranks 1 to 7 map to quintiles 1, 1, 2, 3, 4, 5, 5::

    customer  days  count   spend  R F M  segment      event      opportunity  index
    1            0      6   1,500  5 5 5  Champions    education  100 (capped) 100 (capped)
    2           10      4   1,000  4 4 4  Loyal        education  65 x 0.5     32.5 x 1.35 x 0.5
    3           20      2  80,010  3 2 5  Promising    marriage   70 x 1       70 x 1.05
    4           40      1      30  2 1 3  Hibernating                          6 x 3
    5          100      1      20  1 1 1  Lost                                 3 x 3
    6            5      5      25  5 5 2  Champions    (opted out)
    7           60      3    3.02  1 3 1  At Risk      (opted out)
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardpulse.catalog import batch_jobs
from tests.builders import AS_OF, NOON, make_transaction, days_ago, write_inputs
from tests.support import assert_same_rows, collect_sorted_rows, run_checks_concurrently

EDUCATION = "higher_education"
MARRIAGE = "marriage"
FEES = "UNIVERSITY_FEES"
STUDENT_CARD = "Student Cashback Card & Education Loan Referral"
REWARDS_CARD = "Premium Rewards Card & Luxury Partners Pack"
NO_HISTORY = "Insufficient History"
CAMPAIGN_DATE = days_ago(61)

SCORING_FEEDS = {
    "customers": [{}, {}, {}, {}, {}, {"opted_out": 1}, {"opted_out": 1}, {}],
    "transactions": [
        *[make_transaction(1, 100, days) for days in range(5)],
        make_transaction(1, 1_000, 2, FEES),
        *[make_transaction(2, 50, days) for days in (10, 11, 12)],
        make_transaction(2, 850, 10, FEES),
        make_transaction(3, 80_000, 20, "WEDDING_VENUES"),
        make_transaction(3, 10, 45),
        make_transaction(4, 30, 40),
        make_transaction(5, 20, 100),
        *[make_transaction(6, 5, days) for days in range(5, 10)],
        *[
            make_transaction(7, amount, days)
            for amount, days in (("1", 60), ("1", 61), ("1.02", 62))
        ],
    ],
    "campaign_clicks": [
        {
            "offer_category": "education",
            "channel": "APP",
            "clicked_at": NOON + timedelta(microseconds=999_999),
        },
        {"offer_category": "education"},
        {"offer_category": "education", "clicked_at": NOON + timedelta(hours=12)},
    ],
    "email_opens": [
        {
            "customer_id": 3,
            "offer_category": "lifestyle",
            "opened_at": NOON - timedelta(40),
        }
    ],
    "offer_views": [
        {
            "offer_category": "education",
            "customer_id": customer_id,
            "was_clicked": clicked,
        }
        for customer_id, clicked in ((1, "TRUE"), (1, "0"), (2, "junk"), (None, "0"))
    ],
    "reward_redemptions": [
        *[{"customer_id": customer_id} for customer_id in (1, 6, 8)],
        {"points_redeemed": None, "dollar_value": "2.50"},
    ],
}

CAMPAIGN_FEEDS = {
    "customers": [{}] * 4,
    "transactions": [
        *[make_transaction(1, 9, 70, FEES), make_transaction(1, 10, 30, "TEST_PREP")],
        *[make_transaction(2, 9, 70, FEES)],
        *[
            make_transaction(3, 10_000, 70, "TEST_PREP"),
            make_transaction(3, 9, 1, FEES),
        ],
        *[make_transaction(4, 9, 70), make_transaction(4, 9, 0, FEES)],
    ],
    "offer_conversions": [
        {
            "customer_id": customer_id,
            "score_date": CAMPAIGN_DATE,
            "top_event": event,
            "group_type": group,
            "converted": int(days is not None),
            "conversion_window_days": days,
        }
        for event, group, outcomes in (
            (EDUCATION, "treatment", {1: 7, 2: None, 3: 8, 4: None}),
            (MARRIAGE, "control", {4: 0, 5: None, 6: None, 7: None}),
        )
        for customer_id, days in outcomes.items()
    ],
}

DIRTY_FEEDS = {
    "customers": [{"customer_id": 1}, {"customer_id": 1}, {"customer_id": 2}],
    "transactions": [
        *[
            make_transaction(1, 100, 29),
            make_transaction(1, 100, 29),
            make_transaction(1, 60, 30),
            make_transaction(1, 60, 209),
            make_transaction(1, 7, 210, "misc"),
        ],
        make_transaction(
            2,
            4,
            txn_date="03/04/2025",
            category=" groceries",
            created_at=datetime(2025, 4, 3),
        ),
        make_transaction(2, 5, txn_date="13/04/2025", category=" groceries"),
        make_transaction(2, 6, txn_date="soon"),
        make_transaction(2, -1),
    ],
}

GROUP_PAIRS = [(1, 1, 2), (2, 2, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1), (5, 5, 1)]
NEUTRAL_TREND = (0.0, NO_HISTORY, 1.0)

# Report name -> (input feeds, SQL filter applied to the output, expected rows).
EXAMPLES = {
    "rfm_segment_profile": (
        SCORING_FEEDS,
        "true",
        [
            ("Champions", 2, 763, 3, Decimal("5.5"), Decimal("28.6")),
            ("Loyal", 1, 1_000, 10, 4, Decimal("14.3")),
            ("Promising", 1, 80_010, 20, 2, Decimal("14.3")),
            ("Hibernating", 1, 30, 40, 1, Decimal("14.3")),
            ("Lost", 1, 20, 100, 1, Decimal("14.3")),
            ("At Risk", 1, 3, 60, 3, Decimal("14.3")),
        ],
    ),
    "rfm_reconciliation": (
        SCORING_FEEDS,
        "true",
        [
            *[(measure, *pair) for measure in "FM" for pair in GROUP_PAIRS],
            *[
                ("R", 6 - job_score, 6 - dashboard_score, count)
                for job_score, dashboard_score, count in GROUP_PAIRS
            ],
        ],
    ),
    "customer_score_profile": (
        SCORING_FEEDS,
        "customer_id IN (2, 6, 8)",
        [
            (
                2,
                40,
                "Aldport",
                "HIGH",
                "Elite",
                4,
                4,
                4,
                12,
                "Loyal",
                0.0,
                0.0,
                0.0,
                0.0,
                65.0,
            )
            + (EDUCATION, 32.5, STUDENT_CARD, 0, *NEUTRAL_TREND, 0.5, 1.0),
            (8, 40, "Aldport", "HIGH", "Elite", *[None] * 19),
        ],
    ),
    "segment_event_summary": (
        SCORING_FEEDS,
        "true",
        [
            ("Champions", EDUCATION, 1, 100, 100),
            ("Loyal", EDUCATION, 1, Decimal("21.9"), Decimal("32.5")),
            ("Promising", MARRIAGE, 1, Decimal("73.5"), 70),
        ],
    ),
    "segment_event_matrix": (
        SCORING_FEEDS,
        "true",
        [
            ("Champions", 0, 0, 0, 0, 100, 1),
            ("Loyal", 0, 0, 0, 0, Decimal("21.9"), 1),
            ("Promising", 0, 0, Decimal("73.5"), 0, 0, 1),
        ],
    ),
    "top_priority_customers": (
        SCORING_FEEDS,
        "true",
        [
            (
                1,
                "Aldport",
                "Elite",
                "Champions",
                15,
                EDUCATION,
                100.0,
                NO_HISTORY,
                100.0,
                "IMMEDIATE",
                STUDENT_CARD,
            ),
        ],
    ),
    "label_distributions": (
        SCORING_FEEDS,
        "true",
        [
            ("segment", "Champions", 2),
            *[
                ("segment", name, 1)
                for name in ("Loyal", "Promising", "Hibernating", "Lost", "At Risk")
            ],
            ("velocity_label", NO_HISTORY, 7),
            *[
                ("action_tier", *tier_count)
                for tier_count in (("IMMEDIATE", 1), ("HIGH", 1), ("LOW", 4))
            ],
        ],
    ),
    "product_distribution": (
        SCORING_FEEDS,
        "true",
        [(STUDENT_CARD, EDUCATION, 2, 2 / 3), (REWARDS_CARD, MARRIAGE, 1, 1 / 3)],
    ),
    # A week earlier, customer 1 had no transactions, so customer 3 ranked as a Potential Loyalist (weight 1.2).
    "priority_tier_changes": (
        SCORING_FEEDS,
        "true",
        [
            (1, "LOW", "IMMEDIATE", None, EDUCATION, 9.0, 100.0, "up"),
            (3, "IMMEDIATE", "HIGH", MARRIAGE, MARRIAGE, 84.0, 73.5, "down"),
        ],
    ),
    # With the 0.5 multiplier applied only once, customer 2 scores 43.88.
    # Ranked among only the five consenting customers, customer 3 is At Risk and scores 77.
    "priority_rule_comparison": (
        SCORING_FEEDS,
        "default_tier != variant_tier OR default_tier = 'LOW'",
        [
            ("single_multiplier", "LOW", "MEDIUM", 1),
            ("single_multiplier", "LOW", "LOW", 3),
            ("consent_first", "HIGH", "IMMEDIATE", 1),
            ("consent_first", "LOW", "LOW", 4),
        ],
    ),
    # A month earlier, only customers 3, 4, 5 and 7 had transactions, with R/F scores of 4/1, 5/2, 1/4 and 2/5.
    "segment_migration": (
        SCORING_FEEDS,
        f"score_date = '{AS_OF}'",
        [
            (AS_OF, "New Customer", "Promising", 1, 1.0),
            (AS_OF, "Potential Loyalist", "Hibernating", 1, 1.0),
            (AS_OF, "Cannot Lose", "Lost", 1, 0.5),
            (AS_OF, "Cannot Lose", "At Risk", 1, 0.5),
            (AS_OF, "Unscored", "Champions", 2, 2 / 3),
            (AS_OF, "Unscored", "Loyal", 1, 1 / 3),
        ],
    ),
    "monthly_spend": (
        SCORING_FEEDS,
        "customer_id IN (1, 3, 7)",
        [
            (1, date(2026, 6, 1), 6, 1_500, 250),
            (3, date(2026, 4, 1), 1, 10, 10),
            (3, date(2026, 5, 1), 1, 80_000, 80_000),
            (7, date(2026, 4, 1), 3, Decimal("3.02"), Decimal("1.01")),
        ],
    ),
    "engagement_events": (
        SCORING_FEEDS,
        "true",
        [
            ("click", 1, 1, "education", "app", NOON, 2),
            ("click", 2, 1, "education", "app", NOON, 2),
            ("open", 1, 3, "lifestyle", "email", datetime(2026, 4, 26, 12), 1),
        ],
    ),
    "offer_funnel": (
        SCORING_FEEDS,
        "true",
        [
            ("education", "app", 4, 2, 1, 0, 3, 0.25),
            ("lifestyle", "email", 0, 0, 0, 1, 0, 0.0),
        ],
    ),
    "redemptions_by_segment": (
        SCORING_FEEDS,
        "true",
        [
            ("Champions", "travel", 2, 1, 100, Decimal("3.50")),
            (None, "travel", 1, 1, 100, 1),
        ],
    ),
    "conversion_stats": (
        CAMPAIGN_FEEDS,
        "true",
        [
            (CAMPAIGN_DATE, "treatment", EDUCATION, 4, 2, 40_000),
            (CAMPAIGN_DATE, "control", MARRIAGE, 4, 1, 35_000),
        ],
    ),
    "executive_kpis": (CAMPAIGN_FEEDS, "true", [(75_000, 93_750, 0.5, 0.25, 1.0)]),
    "ab_balance": (
        CAMPAIGN_FEEDS,
        "true",
        [(CAMPAIGN_DATE, 3, 3, 1, 0.5, -0.3 * math.sqrt(6) / 0.4)],
    ),
    "time_to_convert": (
        CAMPAIGN_FEEDS,
        "true",
        [(EDUCATION, 1, 1, 0.5), (EDUCATION, 2, 1, 1.0), (MARRIAGE, 1, 1, 1.0)],
    ),
    # Customers 1-4 scored 65, 65, 25 and 0. Customers 1 and 3 purchased in the outcome window; 4 missed it by a day.
    "event_backtest": (
        CAMPAIGN_FEEDS,
        f"life_event IN ('{EDUCATION}', '{MARRIAGE}')",
        [
            (EDUCATION, 1, 1, 1, 1, 0.5, 0.5),
            (MARRIAGE, 0, 0, 0, 4, 0.0, 0.0),
        ],
    ),
    "threshold_sweep": (
        CAMPAIGN_FEEDS,
        f"life_event = '{EDUCATION}' AND threshold IN (0, 25, 30, 65, 70)",
        [
            (EDUCATION, 0, 4, 2, 0.5, 1.0),
            (EDUCATION, 25, 3, 2, 2 / 3, 1.0),
            (EDUCATION, 30, 2, 1, 0.5, 0.5),
            (EDUCATION, 65, 2, 1, 0.5, 0.5),
            (EDUCATION, 70, 0, 0, 0.0, 0.0),
        ],
    ),
    # Only one signal can reach the threshold of 55 on its own, and test prep spend produces no false positives.
    "signal_weight_grid_search": (
        CAMPAIGN_FEEDS,
        f"life_event = '{EDUCATION}'",
        [
            (EDUCATION, "university_fee_flag", 65, 35, 0.5, 2 / 3),
            (EDUCATION, "test_prep_spend_90d", 25, 55, 0.5, 2 / 3),
            (EDUCATION, "spend_growth_3m", 10, 10, 0.5, 2 / 3),
        ],
    ),
    # Spend in the six prior periods is 60, 0, 0, 0, 0 and 60: mean 20, sample variance 4,800 / 5.
    "velocity_trailing_30d": (
        DIRTY_FEEDS,
        "true",
        [
            (
                1,
                100,
                2,
                20.0,
                math.sqrt(960),
                80 / math.sqrt(960),
                "Strong Positive Anomaly",
            ),
        ],
    ),
    "cleaning_summary": (
        DIRTY_FEEDS,
        "table_name IN ('customers', 'transactions', 'email_opens')",
        [
            ("customers", 3, 2, 1, Decimal("33.33")),
            ("transactions", 9, 6, 3, Decimal("33.33")),
            ("email_opens", 0, 0, 0, 0),
        ],
    ),
    "date_format_audit": (
        DIRTY_FEEDS,
        "true",
        [
            ("iso", 6, 0, 0),
            ("ambiguous", 1, 0, 1),
            ("unambiguous", 1, 0, 0),
            ("unparseable", 1, 0, 0),
        ],
    ),
    "uncategorised_spend": (
        DIRTY_FEEDS,
        "true",
        [(" groceries", 2, 9, "GROCERIES"), ("misc", 1, 7, None)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    jobs = batch_jobs()

    def run_report(name: str) -> list[tuple]:
        feeds, row_filter, _ = EXAMPLES[name]
        return collect_sorted_rows(
            jobs[name](spark, write_inputs(base_dir / name, **feeds)).filter(row_filter)
        )

    return run_checks_concurrently(request, run_report)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
