"""Clean input tables for scoring, sourced from raw feeds (cleaned on read), a warehouse or a database."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import cleaning, consent, engagement
from cardpulse.operators.dedup import first_per_key
from cardpulse.operators.purchases import IS_ATTRIBUTABLE, IS_COMPLETED, filter_eligible
from cardpulse.operators.skew import (
    GROUPING_SHARE,
    SALTING_SHARE,
    KeySample,
    Split,
    bounded_join,
    broadcast_if_small,
    find_hot_keys,
    is_small,
    lookup_join,
    sample_keys,
)
from cardpulse.rules import DEFAULT_AS_OF, Rules
from cardpulse.sources.feeds import read_feed
from cardpulse.sources.jdbc import Database
from cardpulse.sources.schemas import CLEAN_FEEDS, INPUTS
from cardpulse.sources.scratch import materialize
from cardpulse.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

# Broadcast row limit: this many merchant ids, each with a code, take about 30 MB.
BROADCAST_MERCHANTS = 1_000_000


class Inputs(ABC):
    """Base class for reading clean input tables by name."""

    @abstractmethod
    def raw(self, name: str) -> DataFrame:
        """Read a feed as stored, without cleaning it."""

    def table(self, name: str) -> DataFrame:
        """Return the clean rows of a feed."""
        return self.categories if name == "merchant_categories" else self.raw(name)

    def stored(self, name: str) -> DataFrame:
        """Materialize one of the seven cleaned feeds for callers that scan it multiple times."""
        return materialize(self.table(name).select(*CLEAN_FEEDS[name].names))

    @cached_property
    def categories(self) -> DataFrame:
        return broadcast_if_small(self.raw("merchant_categories"))

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    def between(self, start_date: date, end_date: date) -> "Inputs":
        """Return these inputs with a date range hint for pruning. Transactions outside the range may remain."""
        return self

    def admit(self, rows: DataFrame) -> DataFrame:
        """Filter rows to customers who are eligible for scoring and ranking."""
        return rows

    def events(self, rules: Rules) -> DataFrame:
        """Combine clicks and email opens into a single event timeline."""
        return engagement.build_event_timeline(
            self.table("campaign_clicks"), self.table("email_opens"), rules
        )

    def purchases(self, *extra_columns: str, enrich: Transform | None = None) -> Split:
        """Return the customer, merchant, amount, date and any ``extra_columns`` of eligible transactions.

        The result is partitioned by customer. ``enrich`` adds columns before that shuffle.
        """
        return self._by_customer(
            filter_eligible(self.table("transactions")), extra_columns, enrich
        )

    def categorised_purchases(self, *extra_columns: str) -> Split:
        """Return eligible transactions with their ``merchant_category``."""
        keyed_purchases = self.purchases(
            *extra_columns,
            enrich=lambda rows: cleaning.with_category_key(rows, self.categories),
        )
        return keyed_purchases.transform(
            lambda rows: cleaning.with_category_name(rows, self.categories)
        )

    def has_few_merchants_in(self, categories: DataFrame) -> bool:
        """Return whether the result of :meth:`merchants_in` is small enough to broadcast."""
        return is_small(
            self.raw("merchants").join(categories, "category_id"), BROADCAST_MERCHANTS
        )

    def merchants_in(self, categories: DataFrame) -> DataFrame:
        """Return the merchants in ``categories``, joined with its non-key columns.

        Uses the category on the merchant record, which can differ from the one reported at the point of sale.
        """
        merchants = self.table("merchants").select("merchant_id", "category_id")
        return merchants.join(categories, "category_id").drop("category_id")

    def latest_purchases_in(
        self, categories: DataFrame, purchases: Split, *keys: str
    ) -> DataFrame:
        """Aggregate to the latest ``txn_date`` per ``keys`` and merchant before joining to :meth:`merchants_in`."""
        max_txn_date = F.max("txn_date").alias("txn_date")
        latest_purchases = purchases.transform(
            lambda rows: rows.groupBy(*keys, "merchant_id").agg(max_txn_date)
        )
        is_hot_key = find_hot_keys(
            self.raw("transactions"), ["merchant_id"], SALTING_SHARE
        )
        merchants = self.merchants_in(categories)
        return bounded_join(
            latest_purchases.union(),
            merchants,
            "merchant_id",
            is_hot_key,
            "customer_id",
            purchases.n_rows,
        )

    def _by_customer(
        self,
        transactions: DataFrame,
        extra_columns: Sequence[str],
        enrich: Transform | None,
    ) -> Split:
        enriched_df = enrich(transactions) if enrich else transactions
        added_columns = [
            name for name in enriched_df.columns if name not in transactions.columns
        ]
        projected_df = enriched_df.selectExpr(
            *dict.fromkeys([*cleaning.PURCHASE_KEY, *extra_columns, *added_columns])
        )
        n_rows, (is_hot_key,) = self._customer_sample
        return Split.by_key(projected_df, "customer_id", is_hot_key, n_rows)

    @cached_property
    def _customer_sample(self) -> KeySample:
        non_null_df = self.raw("transactions").filter("customer_id IS NOT NULL")
        return sample_keys(non_null_df, [["customer_id"]], GROUPING_SHARE)


@dataclass
class CleanedFeeds(Inputs):
    """Feeds from an input folder, cleaned on read. Transactions dated after ``as_of`` are excluded.

    ``arrived_by`` also excludes transactions that arrived after that date, reproducing that night's run.
    ``day_first`` parses an ambiguous date such as 03/04/2026 as 3 April instead of 4 March. ``single_line``
    lists the CSV feeds with no multiline values, whose files are therefore splittable. Customers in
    ``blocked`` are excluded from profiles, past offers, scoring and ranking.
    """

    spark: SparkSession
    folder: str
    as_of: date = DEFAULT_AS_OF
    arrived_by: date | None = None
    day_first: bool = False
    single_line: Collection[str] = ()
    blocked: DataFrame | None = None

    def admit(self, rows: DataFrame) -> DataFrame:
        return exclude_blocked(rows, self.blocked)

    def raw(self, name: str) -> DataFrame:
        df = read_feed(self.spark, self.folder, name, name in self.single_line)
        if name == "transactions" and self.arrived_by:
            return df.filter(f"date(created_at) <= DATE '{self.arrived_by}'")
        return df

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name == "transactions":
            return cleaning.clean_transactions(
                df, self.categories, self.as_of, self.day_first
            )
        if name == "customers":
            return self.admit(cleaning.clean_customers(df))
        if name == "offer_conversions":
            return self.admit(df)
        if name == "merchants":
            return cleaning.clean_merchants(df)
        return cleaning.clean_log(df, name) if name in cleaning.LOG_COLUMNS else df

    def purchases(self, *extra_columns: str, enrich: Transform | None = None) -> Split:
        def deduplicate_and_filter_completed(df: DataFrame) -> DataFrame:
            return (
                first_per_key(df, cleaning.PURCHASE_KEY)
                .filter("is_completed")
                .drop("is_completed")
            )

        # Duplicates share a customer_id, so deduplication reuses the shuffle by customer.
        valid_df = cleaning.filter_valid_transactions(
            self.raw("transactions").filter(IS_ATTRIBUTABLE), self.as_of, self.day_first
        )
        columns = [*extra_columns, "seq_no", f"{IS_COMPLETED} AS is_completed"]
        return self._by_customer(valid_df, columns, enrich).transform(
            deduplicate_and_filter_completed
        )


@dataclass
class LoadedTables(Inputs):
    """Validated tables written by a warehouse load."""

    warehouse: Warehouse
    days: tuple[date, date] | None = None

    def raw(self, name: str) -> DataFrame:
        df = self.warehouse.read(name)
        if name != "transactions" or self.days is None:
            return df
        start_date, end_date = self.days
        partition_filter = f"txn_month BETWEEN DATE '{start_date.replace(day=1)}' AND DATE '{end_date}'"
        return df.filter(partition_filter if start_date <= end_date else "false")

    def between(self, start_date: date, end_date: date) -> "LoadedTables":
        return replace(self, days=(start_date, end_date))


class ConsentFilteredTables(LoadedTables):
    """Loaded tables with the merged opt-out registry applied.

    A customer is eligible if they consent and are not blocked, so a reinstatement removes a block but
    never overrides the consent flag in their profile.
    """

    @cached_property
    def customers(self) -> DataFrame:
        return exclude_blocked(
            consent.get_consenting_customers(self.table("customers")),
            read_blocked_customers(self.warehouse),
        )

    def admit(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.customers, "customer_id", "left_semi")


def get_warehouse_tables(warehouse: Warehouse) -> LoadedTables:
    """Return a warehouse's loaded tables, applying its merged opt-out registry if one exists."""
    return (
        LoadedTables(warehouse)
        if read_blocked_customers(warehouse) is None
        else ConsentFilteredTables(warehouse)
    )


def get_cleaned_feeds(
    warehouse: Warehouse, folder: str, as_of: date = DEFAULT_AS_OF
) -> CleanedFeeds:
    """Return cleaned feeds for a job that writes to ``warehouse``, applying that warehouse's opt-outs."""
    return CleanedFeeds(
        warehouse.spark, folder, as_of, blocked=read_blocked_customers(warehouse)
    )


def read_blocked_customers(warehouse: Warehouse) -> DataFrame | None:
    """Return the customer ids blocked by the merged opt-out registry, or None if the registry does not exist."""
    registry = warehouse.table("opt_out_status")
    return consent.get_blocked_customers(registry.read()) if registry.exists() else None


def exclude_blocked(rows: DataFrame, blocked: DataFrame | None) -> DataFrame:
    return (
        rows
        if blocked is None
        else lookup_join(rows, blocked, ["customer_id"], "left_anti")
    )


@dataclass
class DatabaseTables(Inputs):
    """Clean tables in a SQL database, named after the feeds. Each is read once, partitioned by id range."""

    spark: SparkSession
    database: Database
    _copies: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._copies:
            schema = CLEAN_FEEDS.get(name, INPUTS[name])
            df = self.database.read(self.spark, name, split_by=schema.names[0])
            source_fields = [column for column in schema if column.name != "seq_no"]
            typed_df = df.select(
                *[F.col(column.name).cast(column.dataType) for column in source_fields]
            )
            self._copies[name] = materialize(
                typed_df.withColumn("seq_no", F.col(schema.names[0]))
            )
        return self._copies[name]
