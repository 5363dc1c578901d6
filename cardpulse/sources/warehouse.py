"""The warehouse directory for job outputs: tables, quarantine tables, reports and rule files."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardpulse.rules import Rules
from cardpulse.sources import files
from cardpulse.sources.schemas import (
    BIGINT,
    CLEAN_FEEDS,
    DATE,
    INPUTS,
    RAW_FEEDS,
    TEXT,
    TIME,
    extend_schema,
    schema,
)
from cardpulse.sources.scratch import new_scratch_folder
from cardpulse.sources.tables import Table

log = logging.getLogger(__name__)

_TRANSACTION_TABLES = ("transactions", "transaction_changes", "superseded_transactions")

# Tables with a fixed schema. Feature and score table schemas depend on the active rules.
SCHEMAS = {
    **CLEAN_FEEDS,
    **{
        f"quarantine/{name}": extend_schema(columns, reason=TEXT)
        for name, columns in CLEAN_FEEDS.items()
    },
    **dict.fromkeys(
        _TRANSACTION_TABLES,
        extend_schema(CLEAN_FEEDS["transactions"], txn_month=DATE, line_id=BIGINT),
    ),
    "deferred_transactions": extend_schema(RAW_FEEDS["transactions"], parsed_date=DATE),
    "transactions_live": extend_schema(CLEAN_FEEDS["transactions"], txn_month=DATE),
    "transactions_archive": extend_schema(CLEAN_FEEDS["transactions"], txn_month=DATE),
    "merchant_categories": INPUTS["merchant_categories"],
    "offer_conversions": INPUTS["offer_conversions"],
    "opt_out_registry": schema(
        customer_id=BIGINT, opted_out_at=TIME, opt_out_channel=TEXT, reinstated_at=TIME
    ),
}

# Per-customer output tables of the streaming jobs.
LIVE_SCORE_TABLES = (
    "life_event_alerts",
    "spend_velocity",
    "engagement_multipliers",
    "offer_outcomes",
)

PARTITION_COLUMNS = {
    **{f"live/{name}": "bucket" for name in LIVE_SCORE_TABLES},
    **{f"quarantine/{name}": "reason" for name in CLEAN_FEEDS},
    **dict.fromkeys(_TRANSACTION_TABLES, "txn_month"),
    "transactions_live": "txn_month",
    "transactions_archive": "txn_month",
    "ledger": "txn_month",
    "ledger_index": "bucket",
    "correction_audit": "delivery_id",
    "customer_rfm": "score_date",
    "customer_scores": "score_date",
    "customer_velocity": "score_date",
    "customer_priority": "score_date",
    "spend_cohorts": "score_date",
    "offer_conversions": "score_date",
    "priority_history": "score_date",
    "score_runs": "score_date",
    "rfm_runs": "score_date",
}


class Warehouse:
    """A directory of named tables. ``folder`` defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_folder(spark, "warehouse")
        self._tables: dict[str, Table] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        partition_by = PARTITION_COLUMNS.get(name)
        table = Table(
            self.spark,
            self.path(name),
            SCHEMAS.get(name),
            partition_by,
            compact=partition_by == "txn_month",
        )
        return self._tables.setdefault(name, table)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name).overwrite(df)
        return self.read(name)

    def quarantine(
        self, name: str, df: DataFrame, reason_col: str = "reason"
    ) -> DataFrame:
        """Overwrite a quarantine table, partitioned by ``reason_col``, and read it back."""
        table = Table(
            self.spark, self.path(f"quarantine/{name}"), partition_by=reason_col
        )
        table.overwrite(df)
        return table.read()

    def report(self, name: str, **sections: Any) -> None:
        """Write ``reports/<name>.json``. DataFrame sections are collected to the driver, so they must be small."""
        document = {
            title: (
                [row.asDict() for row in section.collect()]
                if isinstance(section, DataFrame)
                else section
            )
            for title, section in sections.items()
        }
        files.write_text(
            self.spark,
            self.path(f"reports/{name}.json"),
            json.dumps(document, indent=2, default=str),
        )
        log.info("%s: %s", name, json.dumps(document, default=str))

    def save_rules(self, name: str, rules: Rules) -> None:
        """Write ``rules/<name>.json``, which any job can load as its rules file."""
        files.write_text(self.spark, self.path(f"rules/{name}.json"), rules.to_json())


def load_rules(spark: SparkSession, path: str) -> Rules:
    return Rules.from_json(files.read_text(spark, path))
