"""Read the results stored by earlier runs for one score date, without scanning transactions or logs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators import priority
from cardpulse.plans.inputs import (
    read_blocked_customers,
    get_warehouse_tables,
    exclude_blocked,
)
from cardpulse.sources.warehouse import Warehouse


class NotScoredError(LookupError):
    """Raised when an engine has no stored result for the score date."""


@dataclass
class StoredResults:
    """Each engine's stored table for ``score_date``. Reading a missing result raises :class:`NotScoredError`.

    Customers blocked since the run are excluded, even if their rows have not been purged yet.
    """

    warehouse: Warehouse
    score_date: date

    def has(self, table_name: str) -> bool:
        return str(self.score_date) in self.warehouse.table(table_name).partitions()

    def of(self, table_name: str) -> DataFrame:
        if not self.has(table_name):
            raise NotScoredError(
                f"{self.warehouse.path(table_name)} has no run for {self.score_date}"
            )
        return self._unblocked(
            self.warehouse.table(table_name).read_partition(self.score_date)
        )

    @property
    def rfm(self) -> DataFrame:
        return self.of("customer_rfm")

    @property
    def scores(self) -> DataFrame:
        return self.of("customer_scores")

    @property
    def velocity(self) -> DataFrame:
        return self.of("customer_velocity")

    @property
    def priority(self) -> DataFrame:
        return self.of("customer_priority")

    @cached_property
    def features(self) -> DataFrame | None:
        """The feature table if it matches this score date, otherwise None. It holds only the latest run."""
        table = self.warehouse.table("customer_features")
        if table.exists() and table.read().select("feature_date").take(1) == [
            (self.score_date,)
        ]:
            return self._unblocked(table.read())
        return None

    @property
    def cohorts(self) -> DataFrame:
        """Spend cohorts from this date's features, falling back to the snapshot saved by a full run."""
        df = self.of("spend_cohorts") if self.features is None else self.features
        return df.select("customer_id", "spend_cohort")

    @property
    def customers(self) -> DataFrame:
        return get_warehouse_tables(self.warehouse).customers

    @property
    def engines(self) -> DataFrame:
        """One row per consenting customer, with their profile and the output of all three engines."""
        return priority.join_engine_results(
            self.customers, [self.score_date], self.rfm, self.scores, self.velocity
        )

    @property
    def other_campaigns(self) -> DataFrame:
        """All stored offers except those for this score date, which have no outcomes yet."""
        return self._unblocked(
            self.warehouse.read("offer_conversions").filter(
                F.col("score_date") != self.score_date
            )
        )

    def _unblocked(self, df: DataFrame) -> DataFrame:
        return exclude_blocked(df, read_blocked_customers(self.warehouse))
