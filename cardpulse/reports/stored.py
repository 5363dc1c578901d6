"""Analyst and dashboard reports built from a completed run, without rerunning cleaning or scoring."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import campaigns, dashboards, priority, rfm
from cardpulse.operators.purchases import GRAIN
from cardpulse.plans.stored import StoredResults
from cardpulse.rules import DEFAULT_RULES, Rules
from cardpulse.sources.warehouse import Warehouse


class Report(NamedTuple):
    """A report's builder function and the control total column that consumers sum to verify completeness."""

    answer: Callable[[StoredResults, Rules], DataFrame]
    control_column: str


def _label_distributions(run: StoredResults, _: Rules) -> DataFrame:
    tables = {
        "segment": run.rfm,
        "velocity_label": run.velocity,
        "action_tier": run.priority,
    }
    return dashboards.label_distributions(tables)


def _top_priority_customers(run: StoredResults, _: Rules) -> DataFrame:
    return dashboards.get_top_priority_customers(
        run.engines.join(
            run.priority.select(*GRAIN, "priority_index", "action_tier"), GRAIN
        )
    )


def _customer_evidence(run: StoredResults, rules: Rules) -> DataFrame:
    return dashboards.customer_evidence(
        run.scores.join(run.cohorts, "customer_id", "left"), rules
    )


REPORTS = {
    "rfm_segment_profile": Report(
        lambda run, _: rfm.summarise_segments(run.rfm).drop("score_date"),
        "avg_monetary",
    ),
    "customer_score_profile": Report(
        lambda run, rules: priority.build_score_profile(run.engines, rules).drop(
            "score_date"
        ),
        "rfm_combined",
    ),
    "segment_event_summary": Report(
        lambda run, _: dashboards.segment_event_summary(run.priority),
        "avg_priority_index",
    ),
    "segment_event_matrix": Report(
        lambda run, rules: dashboards.segment_event_matrix(run.priority, rules),
        "customer_count",
    ),
    "label_distributions": Report(_label_distributions, "customer_count"),
    "product_distribution": Report(
        lambda run, _: dashboards.product_distribution(run.scores), "customer_count"
    ),
    "top_priority_customers": Report(_top_priority_customers, "opportunity_score"),
    "target_leads": Report(
        lambda run, _: dashboards.rank_leads(
            run.scores.join(run.customers, "customer_id")
        ),
        "opportunity_score",
    ),
    "customer_evidence": Report(_customer_evidence, "conflict_flag"),
    "conversion_stats": Report(
        lambda run, rules: campaigns.conversion_stats(run.other_campaigns, rules),
        "conversions",
    ),
    "event_precision": Report(
        lambda run, rules: campaigns.event_precision(run.other_campaigns, rules),
        "conversions",
    ),
    "ab_uplift": Report(
        lambda run, rules: campaigns.ab_uplift(run.other_campaigns, rules),
        "projected_spend",
    ),
    "executive_kpis": Report(
        lambda run, rules: campaigns.executive_kpis(run.other_campaigns, rules),
        "projected_spend",
    ),
}


def stored_report(
    spark: SparkSession,
    warehouse_dir: str,
    report: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the named report using only a completed run's stored customers, features, scores and offers."""
    if report not in REPORTS:
        raise ValueError(f"report must be one of {list(REPORTS)}")
    return REPORTS[report].answer(
        StoredResults(Warehouse(spark, warehouse_dir), as_of), rules
    )
