"""Scoring engines that run together or individually on a loaded warehouse, without reading raw feeds."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardpulse.functions.dates import months_before
from cardpulse.jobs.loading import load_tables, loaded_warehouse
from cardpulse.jobs.parallel import run_in_parallel
from cardpulse.jobs.scoring import (
    store_priority,
    store_rfm,
    store_scores,
    store_velocity,
)
from cardpulse.operators import priority
from cardpulse.plans.inputs import CleanedFeeds, get_warehouse_tables
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.plans.stored import StoredResults
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.scratch import discards_scratch, create_small_dataframe
from cardpulse.sources.warehouse import Warehouse

# Customer summary parts that each engine requires when run standalone.
ENGINE_PARTS = {
    "customer_features": Part.FEATURES,
    "customer_rfm": Part.RFM,
    "customer_scores": Part.SCORES,
    "customer_velocity": Part.VELOCITY,
    "customer_priority": Part(0),
}

# Schemas of the columns that the priority index reads from each upstream engine.
_FUSED_COLUMNS = {
    "customer_rfm": "rfm_combined int, segment string",
    "customer_scores": (
        "opportunity_score double, engagement_multiplier double, channel_multiplier double,"
        " top_event string, recommended_product string"
    ),
    "customer_velocity": "velocity_weight double",
}


class Engines:
    """Runs the five scoring engines for one date, sharing a single scan of the purchases.

    A full run deletes the date's stale rows and stores its spend cohorts for later reports. If ``only`` specifies
    an engine, that engine writes only its own table, with the same write semantics as when it runs on raw feeds.
    """

    def __init__(
        self, warehouse: Warehouse, as_of: date, rules: Rules, only: str | None = None
    ):
        self._warehouse = warehouse
        self._as_of = as_of
        self._rules = rules
        self._is_whole_run = only is None
        self._scoring = Scoring(
            get_warehouse_tables(warehouse),
            [as_of],
            ENGINE_PARTS[only] if only else Part.ALL,
            rules,
        )

    @property
    def stages(self) -> dict[str, Callable[[], DataFrame]]:
        """Engine stages keyed by name, in dependency order."""
        return {
            stage.__name__: stage
            for stage in (
                self.features,
                self.rfm,
                self.scores,
                self.velocity,
                self.priority,
            )
        }

    def run_all(self) -> None:
        """Run features to materialize the customer summary, then its three consumers in parallel, then priority."""
        self.features()
        run_in_parallel(
            self._warehouse.spark,
            ("rfm", "scores", "velocity"),
            lambda name: self.stages[name](),
        )
        self.priority()

    def features(self) -> DataFrame:
        features_df = self._warehouse.publish(
            "customer_features", self._scoring.features
        )
        if self._is_whole_run:
            cohorts_df = features_df.selectExpr(
                "customer_id", "feature_date AS score_date", "spend_cohort"
            )
            self._warehouse.table("spend_cohorts").replace_partitions(
                cohorts_df, [self._as_of]
            )
        return features_df

    def rfm(self) -> DataFrame:
        return store_rfm(
            self._warehouse, self._scoring.rfm, self._as_of, self._is_whole_run
        )

    def scores(self) -> DataFrame:
        """Compute and store scores from this date's stored features, falling back to the loaded tables."""
        features_df = StoredResults(self._warehouse, self._as_of).features
        scores_df = (
            self._scoring.scores
            if features_df is None
            else self._scoring.scores_from(features_df)
        )
        return store_scores(self._warehouse, scores_df, self._as_of)

    def velocity(self) -> DataFrame:
        return store_velocity(
            self._warehouse, self._scoring.velocity, self._as_of, self._is_whole_run
        )

    def priority(self) -> DataFrame:
        """Compute and store priorities from this date's stored results, using defaults for engines that have not run."""
        stored_results = StoredResults(self._warehouse, self._as_of)
        spark = self._warehouse.spark

        def read_result(name: str) -> DataFrame:
            if stored_results.has(name):
                return stored_results.of(name)
            return create_small_dataframe(
                spark,
                [],
                f"customer_id bigint, score_date date, {_FUSED_COLUMNS[name]}",
            )

        engine_results = priority.join_engine_results(
            stored_results.customers, [self._as_of], *map(read_result, _FUSED_COLUMNS)
        )
        priority_df = priority.customer_priority(engine_results, self._rules)
        return store_priority(
            self._warehouse, priority_df, self._as_of, self._rules, self._is_whole_run
        )


@discards_scratch
def run_engine(
    spark: SparkSession,
    warehouse_dir: str,
    engine: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run one scoring engine on the loaded tables, updating only its own table and triggering no other engines."""
    if engine not in ENGINE_PARTS:
        raise ValueError(f"engine must be one of {list(ENGINE_PARTS)}")
    engines = Engines(loaded_warehouse(spark, warehouse_dir), as_of, rules, only=engine)
    return engines.stages[engine.removeprefix("customer_")]()


@discards_scratch
def single_engine_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the feeds once, run each engine individually and return the stored results per customer.

    Only month-old velocity results exist when the priority engine runs, so it uses the default velocity weight.
    """
    warehouse = Warehouse(spark, output_dir)
    load_tables(CleanedFeeds(spark, data_dir, as_of), warehouse)
    run_engine(
        spark, warehouse.folder, "customer_velocity", months_before(as_of, 1), rules
    )
    output_columns = {
        "customer_rfm": ["rfm_score", "segment"],
        "customer_features": ["spend_cohort"],
        "customer_scores": ["top_event", "opportunity_score"],
        "customer_priority": ["priority_index", "action_tier"],
        "customer_velocity": ["velocity_score", "velocity_weight"],
    }
    results_by_engine = {
        engine: run_engine(spark, warehouse.folder, engine, as_of, rules)
        for engine in output_columns
    }
    result_dfs = [
        results_by_engine[engine].select("customer_id", *output_columns[engine])
        for engine in ENGINE_PARTS
    ]
    customers_df = warehouse.read("customers").select("customer_id")
    return reduce(
        lambda acc, df: acc.join(df, "customer_id", "left"), result_dfs, customers_df
    )
