"""Opt-out jobs: update the registry and purge blocked customers from stored results."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.jobs.parallel import run_in_parallel
from cardpulse.operators import consent
from cardpulse.operators.skew import lookup_join
from cardpulse.plans.inputs import CleanedFeeds, Inputs
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources import files
from cardpulse.sources.csv_files import READ_OPTIONS, write_csv
from cardpulse.sources.scratch import (
    discards_scratch,
    materialize,
    create_small_dataframe,
)
from cardpulse.sources.tables import Table
from cardpulse.sources.warehouse import LIVE_SCORE_TABLES, Warehouse

PERSONAL_TABLES = (
    "customer_features",
    "customer_rfm",
    "customer_scores",
    "customer_velocity",
    "customer_priority",
    "offer_conversions",
)

# Additional customer-level tables, which are purged if they exist.
DERIVED_TABLES = (
    "spend_cohorts",
    "priority_history",
    "correction_audit",
    "score_runs",
    "rfm_runs",
    "approx_rfm_scores",
    "rfm_clusters",
    "customer_lifetime_value",
    "conversion_predictions",
    "click_predictions",
    "target_leads",
    "dashboards/customer_evidence",
    "dashboards/target_leads",
    "dashboards/top_priority_customers",
    "dashboards/velocity_calendar",
    "published/customer_evidence",
    "published/customer_score_profile",
    "published/target_leads",
    "published/top_priority_customers",
    *[f"live/{name}" for name in LIVE_SCORE_TABLES],
)


@discards_scratch
def opt_out_registry_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge opt-out requests and reinstatements into the registry, keeping one current entry per customer."""
    return update_registry(CleanedFeeds(spark, data_dir), Warehouse(spark, output_dir))


@discards_scratch
def opt_out_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Delete blocked customers from every feature, score and campaign table, and report the row counts.

    Any of the six main tables missing from the output directory are built first, for the score date ``as_of``.
    The result has one row per main table. Derived tables, live tables and lead exports are also purged, and their
    counts are written to ``reports/opt_out_purge.json``.
    """
    feeds = CleanedFeeds(spark, data_dir, as_of)
    warehouse = Warehouse(spark, output_dir)
    if missing := [
        name for name in PERSONAL_TABLES if warehouse.table(name).needs_seed()
    ]:
        _build_tables(
            warehouse,
            missing,
            Scoring.for_warehouse(warehouse, data_dir, as_of, Part.ALL, rules),
        )

    blocked_df = consent.get_blocked_customers(update_registry(feeds, warehouse))
    names = [
        *PERSONAL_TABLES,
        *[name for name in DERIVED_TABLES if warehouse.table(name).exists()],
    ]
    purge_stats = run_in_parallel(
        spark, names, lambda name: purge(warehouse.table(name), blocked_df)
    )
    exports = [
        f"leads/{day}" for day in files.list_names(spark, warehouse.path("leads"))
    ]
    purge_stats |= run_in_parallel(
        spark,
        exports,
        lambda name: purge_leads(spark, warehouse.path(name), blocked_df),
    )
    warehouse.report("opt_out_purge", **purge_stats)
    schema = "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint, customers_deleted bigint"
    return create_small_dataframe(
        spark, [(name, *purge_stats[name].values()) for name in PERSONAL_TABLES], schema
    )


def update_registry(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Upsert valid requests into the registry, quarantine invalid ones and return the updated registry."""
    registry = warehouse.table("opt_out_status")
    signup_entries_df = consent.to_registry_entries(
        consent.opt_out_registry(inputs.customers)
    )
    registry.seed(lambda: signup_entries_df)

    requests_df = consent.get_latest_requests(inputs.table("opt_out_requests"))
    warehouse.quarantine("opt_out_requests", requests_df.filter("reason IS NOT NULL"))
    registry.upsert(
        consent.merge_requests(
            registry.read().unionByName(signup_entries_df), requests_df
        ),
        ["customer_id"],
    )
    return registry.read()


def purge(table: Table, blocked_df: DataFrame) -> dict[str, int]:
    """Delete the blocked customers' rows, verify that none remain readable, and return the purge counts."""
    return _purge_and_verify(
        table.path, table.read, lambda: table.merge(remove=blocked_df), blocked_df
    )


def read_leads(spark: SparkSession, path: str) -> DataFrame:
    """Read a lead export with all columns except ``customer_id`` as strings. An empty export has no data files."""
    if not any(name.startswith("top_event=") for name in files.list_names(spark, path)):
        return create_small_dataframe(
            spark, [], "customer_id bigint, lead_rank string, top_event string"
        )
    return (
        spark.read.options(**READ_OPTIONS)
        .csv(path)
        .withColumn("customer_id", F.expr("bigint(customer_id)"))
    )


def purge_leads(
    spark: SparkSession, path: str, blocked_df: DataFrame
) -> dict[str, int]:
    """Rewrite a lead export without the blocked customers. The remaining leads keep their ranks."""

    def rewrite() -> None:
        remaining_df = materialize(
            read_leads(spark, path).join(blocked_df, "customer_id", "left_anti")
        )
        write_csv(remaining_df, path, folder_per="top_event")

    return _purge_and_verify(path, lambda: read_leads(spark, path), rewrite, blocked_df)


def _purge_and_verify(
    path: str,
    read: Callable[[], DataFrame],
    delete: Callable[[], None],
    blocked_df: DataFrame,
) -> dict[str, int]:
    def count_rows_and_blocked_customers():
        flagged_df = lookup_join(
            read(),
            blocked_df.selectExpr("customer_id", "customer_id AS blocked_id"),
            ["customer_id"],
        )
        return flagged_df.agg(F.count("*"), F.count_distinct("blocked_id")).first()

    rows_before, customers_deleted = rows_after, blocked_remaining = (
        count_rows_and_blocked_customers()
    )
    if customers_deleted:
        delete()
        rows_after, blocked_remaining = count_rows_and_blocked_customers()
    if blocked_remaining:
        raise RuntimeError(
            f"{blocked_remaining} blocked customers can still be read from {path}"
        )
    return {
        "rows_before": rows_before,
        "rows_deleted": rows_before - rows_after,
        "rows_after": rows_after,
        "customers_deleted": customers_deleted,
    }


def _build_tables(warehouse: Warehouse, names: Sequence[str], scoring: Scoring) -> None:
    builders = {
        "customer_features": lambda: scoring.features,
        "customer_rfm": lambda: scoring.rfm,
        "customer_scores": lambda: scoring.scores,
        "customer_velocity": lambda: scoring.velocity,
        "customer_priority": lambda: scoring.priority,
        "offer_conversions": lambda: scoring.inputs.table("offer_conversions"),
    }
    seed_dfs = {name: builders[name]() for name in names}
    run_in_parallel(
        warehouse.spark,
        names,
        lambda name: warehouse.table(name).seed(lambda: seed_dfs[name]),
    )
