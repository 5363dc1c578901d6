"""Publish leads, offers and dashboards with opt-outs applied, and summarise the published rows for auditing."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardpulse.jobs.campaigns import campaign_feedback_run, target_leads
from cardpulse.jobs.dashboards import dashboard_refresh
from cardpulse.jobs.privacy import opt_out_registry_merge, read_leads
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.warehouse import Warehouse

# The dashboard tables most affected by blocking a customer, mapped to their label and key metric expressions.
_DASHBOARD_SUMMARY_COLUMNS = {
    "customer_evidence": ("spend_cohort", "conflict_flag"),
    "top_priority_customers": ("segment", "priority_index"),
    "velocity_calendar": ("velocity_label", "current_spend"),
    "rfm_segment_profile": ("segment", "customer_count"),
    "executive_kpis": ("'all'", "realized_spend"),
}


def consent_publishing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the opt-out requests, then run the lead export, campaign feedback and dashboard refresh jobs.

    Each of the three jobs reads the registry from the warehouse and excludes blocked customers. For privacy audits,
    the result has one row for every stored row of the lead export, the campaign and five dashboard tables.
    """
    warehouse = Warehouse(spark, output_dir)
    opt_out_registry_merge(spark, data_dir, warehouse.folder)
    target_leads(spark, data_dir, warehouse.folder, as_of, rules)
    offers_df = campaign_feedback_run(spark, data_dir, warehouse.folder, as_of, rules)
    dashboard_refresh(spark, data_dir, warehouse.folder, as_of, rules)
    summary_dfs = [
        _to_summary_rows(
            "target_leads",
            read_leads(spark, warehouse.path(f"leads/{as_of}")),
            "top_event",
            "lead_rank",
        ),
        _to_summary_rows("offer_conversions", offers_df, "top_event", "converted"),
        *[
            _to_summary_rows(name, warehouse.read(f"dashboards/{name}"), *exprs)
            for name, exprs in _DASHBOARD_SUMMARY_COLUMNS.items()
        ],
    ]
    return reduce(DataFrame.union, summary_dfs)


def _to_summary_rows(
    name: str, df: DataFrame, label_expr: str, metric_expr: str
) -> DataFrame:
    customer_expr = (
        "customer_id" if "customer_id" in df.columns else "bigint(NULL) AS customer_id"
    )
    return df.selectExpr(
        f"'{name}' AS output_name",
        customer_expr,
        f"{label_expr} AS label",
        f"double({metric_expr}) AS figure",
    )
