"""Jobs that publish the tables for the executive, customer and product dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.jobs.nightly import nightly_scoring_run
from cardpulse.jobs.parallel import run_in_parallel
from cardpulse.operators import campaigns, dashboards, priority, rfm, velocity
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.plans.stored import StoredResults
from cardpulse.reports.stored import REPORTS
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.scratch import (
    discards_scratch,
    materialize,
    create_small_dataframe,
)
from cardpulse.sources.warehouse import Warehouse


@discards_scratch
def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the nine dashboard tables from a single scoring run for consistency, and return their row counts."""
    warehouse = Warehouse(spark, output_dir)
    scoring = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.ALL, rules)
    offers = scoring.inputs.table("offer_conversions")
    engine_results = materialize(scoring.engines)
    builders = {
        "executive_kpis": lambda: campaigns.executive_kpis(offers, rules),
        "conversion_stats": lambda: campaigns.conversion_stats(offers, rules),
        "customer_evidence": lambda: dashboards.customer_evidence(
            engine_results.filter("consents"), rules
        ),
        "product_distribution": lambda: dashboards.product_distribution(engine_results),
        "target_leads": lambda: dashboards.rank_leads(engine_results),
        "rfm_segment_profile": lambda: rfm.summarise_segments(scoring.rfm).drop(
            "score_date"
        ),
        "segment_event_summary": lambda: dashboards.segment_event_summary(
            priority.customer_priority(engine_results, rules)
        ),
        "top_priority_customers": lambda: dashboards.top_priority_customers(
            engine_results, rules
        ),
        "velocity_calendar": lambda: velocity.compute_calendar_velocity(
            scoring.summary
        ).drop("score_date"),
    }
    row_counts = run_in_parallel(
        spark,
        builders,
        lambda name: warehouse.publish(f"dashboards/{name}", builders[name]()).count(),
    )
    rows = [(name, as_of, count) for name, count in row_counts.items()]
    return create_small_dataframe(
        spark, rows, "table_name string, score_date date, row_count bigint"
    )


@discards_scratch
def publish_reports(
    spark: SparkSession, warehouse_dir: str, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish a completed run's thirteen reports under ``published/`` and return their row counts and control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    results = StoredResults(warehouse, as_of)

    def publish_report(name: str) -> tuple:
        report_df = warehouse.publish(
            f"published/{name}", REPORTS[name].answer(results, rules)
        )
        control_total = F.coalesce(F.sum(REPORTS[name].control_column), F.lit(0)).cast(
            "double"
        )
        return name, *report_df.agg(F.count("*"), control_total).first()

    rows = run_in_parallel(spark, REPORTS, publish_report).values()
    return create_small_dataframe(
        spark, rows, "report string, row_count bigint, control_total double"
    )


def stored_score_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run nightly scoring, then publish its reports using only the stored tables."""
    warehouse_dir = Warehouse(spark, output_dir).folder
    nightly_scoring_run(spark, data_dir, warehouse_dir, as_of, rules)
    return publish_reports(spark, warehouse_dir, as_of, rules)
