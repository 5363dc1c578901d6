"""Scoring jobs that run on raw feeds. The ``store_`` functions are shared with the warehouse scoring engines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import dashboards, rfm
from cardpulse.operators.purchases import GRAIN
from cardpulse.operators.ranking import (
    Cut,
    Cuts,
    compute_approximate_cuts,
    quantile_ends,
)
from cardpulse.plans.inputs import read_blocked_customers
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.scratch import discards_scratch, create_small_dataframe
from cardpulse.sources.warehouse import Warehouse


@discards_scratch
def customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the table of life-event spending features, one row per consenting buyer."""
    warehouse = Warehouse(spark, output_dir)
    scoring = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.FEATURES, rules)
    return warehouse.publish("customer_features", scoring.features)


@discards_scratch
def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value, and upsert into the date partition."""
    warehouse = Warehouse(spark, output_dir)
    scoring = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.RFM, rules)
    return store_rfm(warehouse, scoring.rfm, as_of)


@discards_scratch
def customer_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score the life events, select the top one, weight it by engagement, and overwrite the date partition."""
    warehouse = Warehouse(spark, output_dir)
    scoring = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.SCORES, rules)
    return store_scores(warehouse, scoring.scores, as_of)


@discards_scratch
def customer_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each customer's latest month of spend with their own baseline, and upsert into the date partition."""
    warehouse = Warehouse(spark, output_dir)
    scoring = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.VELOCITY, rules)
    return store_velocity(warehouse, scoring.velocity, as_of)


@discards_scratch
def customer_priority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Combine the three engines' scores and upsert a priority index and action tier per consenting customer."""
    warehouse = Warehouse(spark, output_dir)
    scoring = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.PRIORITY, rules)
    return store_priority(warehouse, scoring.priority, as_of, rules)


@discards_scratch
def approx_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute fast RFM scores from approximate quintile boundaries, which are stored for scoring new customers."""
    warehouse = Warehouse(spark, output_dir)
    buyers_df = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.RFM).buyers
    boundaries = [
        (measure, quintile, cut.value)
        for measure, cuts_by_date in compute_approximate_cuts(
            buyers_df, rfm.MEASURES, rfm.NUM_GROUPS, quantile_ends
        ).items()
        for quintile, cut in enumerate(cuts_by_date[as_of], start=1)
    ]
    schema = "measure string, quintile int, upper_bound decimal(22,2)"
    warehouse.publish(
        "rfm_boundaries", create_small_dataframe(spark, boundaries, schema)
    )
    scored_df = rfm.customer_rfm(buyers_df, load_rfm_boundaries(warehouse, as_of))
    return warehouse.publish(
        "approx_rfm_scores", scored_df.drop("score_date", "rfm_score", "rfm_combined")
    )


def load_rfm_boundaries(warehouse: Warehouse, score_date: date) -> Cuts:
    """Load the stored quintile boundaries for scoring customers measured on ``score_date``."""
    rows = sorted(
        warehouse.read("rfm_boundaries").collect(), key=lambda row: row.quintile
    )
    return {
        measure: {
            score_date: [Cut(row.upper_bound) for row in rows if row.measure == measure]
        }
        for measure in {row.measure for row in rows}
    }


def store_rfm(
    warehouse: Warehouse, df: DataFrame, as_of: date, replace: bool = False
) -> DataFrame:
    stored_df = _write_date_partition(warehouse, "customer_rfm", df, as_of, replace)
    warehouse.report(
        f"customer_rfm/{as_of}", segments=dashboards.count_by(stored_df, "segment")
    )
    return stored_df


def store_scores(warehouse: Warehouse, df: DataFrame, as_of: date) -> DataFrame:
    return _write_date_partition(warehouse, "customer_scores", df, as_of, replace=True)


def store_velocity(
    warehouse: Warehouse, df: DataFrame, as_of: date, replace: bool = False
) -> DataFrame:
    stored_df = _write_date_partition(
        warehouse, "customer_velocity", df, as_of, replace
    )
    warehouse.report(
        f"customer_velocity/{as_of}",
        labels=dashboards.count_by(stored_df, "velocity_label"),
    )
    return stored_df


def store_priority(
    warehouse: Warehouse,
    df: DataFrame,
    as_of: date,
    rules: Rules,
    replace: bool = False,
) -> DataFrame:
    stored_df = _write_date_partition(
        warehouse, "customer_priority", df, as_of, replace
    )
    warehouse.report(
        f"customer_priority/{as_of}",
        segment_by_event=dashboards.segment_event_matrix(stored_df, rules),
        tiers=dashboards.count_by(stored_df, "action_tier"),
    )
    return stored_df


def _write_date_partition(
    warehouse: Warehouse, name: str, df: DataFrame, as_of: date, replace: bool
) -> DataFrame:
    """Upsert ``df`` into the ``as_of`` partition, or overwrite the partition if ``replace`` is set.

    An upsert rewrites the partition's other rows, so customers blocked since the last write are deleted first.
    """
    table = warehouse.table(name)
    if replace:
        table.replace_partitions(df, [as_of])
    else:
        if (blocked_df := read_blocked_customers(warehouse)) is not None and str(
            as_of
        ) in table.partitions():
            table.merge(remove=blocked_df, partitions=[as_of])
        table.upsert(df, GRAIN, partitions=[as_of])
    return table.read_partition(as_of)
