"""The end-to-end nightly batch pipeline, from raw exports to campaign offers."""

import logging
import time
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardpulse.jobs.campaigns import seed_offers, store_campaign
from cardpulse.jobs.cleaning import ParsedCleanFiles, write_clean_files
from cardpulse.jobs.engines import Engines
from cardpulse.jobs.loading import load_tables
from cardpulse.jobs.privacy import update_registry
from cardpulse.operators.purchases import GRAIN
from cardpulse.plans.inputs import CleanedFeeds, LoadedTables
from cardpulse.plans.stored import StoredResults
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources.scratch import discards_scratch
from cardpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage of the nightly run fails. Downstream stages are not started."""


@discards_scratch
def nightly_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    day_first: bool = False,
    start_at: str = "clean",
    single_line: Collection[str] = (),
) -> DataFrame:
    """Clean, load, score and generate offers for one date, and return the priorities with their campaign groups.

    Each stage reads the stored output of upstream stages and overwrites the date's rows, so a rerun on corrected
    input leaves no stale data. After a failure, rerun the pipeline or pass the failed stage as ``start_at``.
    Stage outcomes are written to ``reports/nightly/<date>.json``. If the warehouse has a merged opt-out
    registry, only eligible customers are scored, as in :func:`consent_scoring_run`. The load stage applies
    previously accepted corrections on top of the feeds before scoring.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds = CleanedFeeds(
        spark, data_dir, as_of, day_first=day_first, single_line=single_line
    )
    stages = _stages(feeds, warehouse, as_of, rules)
    if start_at not in stages:
        raise ValueError(f"start_at must be one of {list(stages)}")

    outcomes = {name: {"status": "not run"} for name in stages}
    for name in list(stages)[list(stages).index(start_at) :]:
        start_time, status = time.monotonic(), "failed"
        try:
            stages[name]()
            status = "succeeded"
        except Exception as error:
            raise StageFailed(
                f"stage {name!r} failed; resume with start_at={name!r}"
            ) from error
        finally:
            outcomes[name] = {
                "status": status,
                "seconds": round(time.monotonic() - start_time, 2),
            }
            log.info(
                "stage %s %s after %.2f s", name, status, outcomes[name]["seconds"]
            )
            warehouse.report(f"nightly/{as_of}", stages=outcomes)

    groups_df = (
        warehouse.table("offer_conversions")
        .read_partition(as_of)
        .select(*GRAIN, "group_type")
    )
    return StoredResults(warehouse, as_of).priority.join(groups_df, GRAIN, "left")


@discards_scratch
def consent_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    day_first: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Merge the opt-out requests, then run the nightly pipeline for consenting customers who are not blocked.

    Other customers never get a feature, score or offer, even temporarily, and are excluded from the computation of
    cohorts and quintiles.
    """
    warehouse = Warehouse(spark, output_dir)
    update_registry(CleanedFeeds(spark, data_dir, single_line=single_line), warehouse)
    scored_df = nightly_scoring_run(
        spark,
        data_dir,
        warehouse.folder,
        as_of,
        rules,
        day_first,
        single_line=single_line,
    )
    with_cohort_df = scored_df.join(
        StoredResults(warehouse, as_of).cohorts, "customer_id", "left"
    )
    return with_cohort_df.select(
        *scored_df.drop("group_type").columns, "spend_cohort", "group_type"
    )


def _stages(
    feeds: CleanedFeeds, warehouse: Warehouse, as_of: date, rules: Rules
) -> dict[str, Callable[[], object]]:
    def run_campaign() -> None:
        seed_offers(warehouse, feeds)
        store_campaign(
            warehouse,
            LoadedTables(warehouse),
            StoredResults(warehouse, as_of).scores,
            as_of,
            as_of,
            rules,
        )

    clean_files = ParsedCleanFiles(feeds, warehouse)
    return {
        "clean": lambda: write_clean_files(clean_files),
        "load": lambda: warehouse.report(
            "load", tables=load_tables(clean_files, warehouse)
        ),
        **Engines(warehouse, as_of, rules).stages,
        "campaign": run_campaign,
    }
