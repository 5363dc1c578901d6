"""Warehouse integrity constraints. Parquet does not enforce them, so they are validated before each load."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cardpulse.operators.dedup import find_duplicates
from cardpulse.operators.membership import with_suspect_flag
from cardpulse.operators.skew import (
    SALTING_SHARE,
    find_hot_keys_per_key_set,
    lookup_join,
    salt,
    salted_lookup_join,
)
from cardpulse.sources.schemas import CLEAN_FEEDS
from cardpulse.sources.scratch import materialize


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for a table. Every column is non-nullable unless listed in ``optional``.

    ``allowed`` values are matched case-insensitively. ``parents`` maps a foreign key to its parent table, which has
    a column of the same name. ``unique`` names a unique key that cleaning does not already deduplicate.
    """

    optional: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    unique: str | None = None


ENGAGEMENT_CHANNELS = ("email", "app", "web", "sms")

# Allowed values and foreign keys of the seven cleaned tables, with parent tables listed first.
CONSTRAINTS = {
    "customers": Constraints(
        optional=("life_stage",),
        allowed={"income_band": ("LOW", "MEDIUM", "HIGH", "PREMIUM")},
    ),
    "merchants": Constraints(
        optional=("city",), parents={"category_id": "merchant_categories"}
    ),
    "transactions": Constraints(
        optional=("txn_city",),
        allowed={
            "channel": ("online", "in_store", "contactless", "international"),
            "status": ("completed", "pending", "reversed"),
        },
        parents={"merchant_id": "merchants", "customer_id": "customers"},
        unique="txn_id",
    ),
    "offer_views": Constraints(
        optional=("placement_id",),
        allowed={"channel": ENGAGEMENT_CHANNELS},
        parents={"customer_id": "customers"},
    ),
    "email_opens": Constraints(
        optional=("device_type",),
        allowed={"device_type": ("mobile", "desktop", "tablet")},
        parents={"customer_id": "customers"},
    ),
    "campaign_clicks": Constraints(
        allowed={"channel": ENGAGEMENT_CHANNELS}, parents={"customer_id": "customers"}
    ),
    "reward_redemptions": Constraints(parents={"customer_id": "customers"}),
}


class TableSource(Protocol):
    def table(self, name: str) -> DataFrame:
        """Return the cleaned rows of a table."""

    def raw(self, name: str) -> DataFrame:
        """Return the stored raw rows that the cleaned table is derived from."""

    def stored(self, name: str) -> DataFrame:
        """Return the cleaned rows in a form that is cheap to read multiple times."""


def count_violations(name: str, source: TableSource, parents: TableSource) -> DataFrame:
    """Count the rows that violate each constraint, including zero counts. Constraints are counted independently."""
    count_exprs = {
        check: f"count_if({condition})"
        for check, condition in _build_violation_conditions(name).items()
    }
    if key := CONSTRAINTS[name].unique:
        count_exprs[key, "unique"] = f"count({key}) - count(DISTINCT {key})"
    structs_sql = ", ".join(
        f"struct('{column}', '{rule}', {count})"
        for (column, rule), count in count_exprs.items()
    )
    joined_df = _join_parents(
        name,
        source.table(name),
        parents,
        _find_hot_constraint_keys(name, source.raw(name)),
    )
    counts_df = joined_df.selectExpr(f"array({structs_sql}) AS counts")
    return counts_df.selectExpr(
        f"'{name}' AS table_name", "inline(counts) AS (column_name, rule, violations)"
    )


class ValidationResult(NamedTuple):
    """A table's input row count, the rows accepted for loading, and the rejected rows."""

    offered_rows: int
    accepted: DataFrame
    rejected: DataFrame


def enforce_constraints(
    name: str, source: TableSource, parents: TableSource
) -> ValidationResult:
    """Reject invalid rows, with the first violated constraint as the ``reason``, such as ``not_null.amount``.

    Uniqueness is checked last, among otherwise valid rows, and the earliest row per key is kept.
    """
    if _has_multiple_keys(name):
        return judge(name, source.stored(name), parents)
    return _validate_with_joins(
        name, source.table(name), parents, like=source.raw(name)
    )


def judge(name: str, df: DataFrame, parents: TableSource) -> ValidationResult:
    """Variant of :func:`enforce_constraints` for a materialized DataFrame, which is read multiple times.

    Each key can require a shuffle of full rows. For tables with multiple keys, orphans and duplicates are therefore
    detected from the key columns alone, and only the rows that may violate a constraint are joined.
    """
    if not _has_multiple_keys(name):
        return _validate_with_joins(name, df, parents, like=df)
    columns = CLEAN_FEEDS[name].names
    constraints = CONSTRAINTS[name]
    suspect_keys = [
        df.select(key)
        .distinct()
        .join(parents.table(parent).select(key), key, "left_anti")
        for key, parent in constraints.parents.items()
    ]
    if constraints.unique:
        suspect_keys.append(
            df.groupBy(constraints.unique).count().filter("count > 1").drop("count")
        )
    conditions = [
        condition
        for (_, rule), condition in _build_violation_conditions(name).items()
        if rule != "foreign_key"
    ]
    flagged_df = with_suspect_flag(df, suspect_keys)
    needs_check = F.expr(f"({' OR '.join(['is_suspect', *conditions])}) IS TRUE")
    suspect_df = materialize(flagged_df.filter(needs_check).select(*columns))
    _, accepted_df, rejected_df = _validate_with_joins(
        name, suspect_df, parents, like=suspect_df
    )
    return ValidationResult(
        df.count(),
        flagged_df.filter(~needs_check).select(*columns).union(accepted_df),
        rejected_df,
    )


def _has_multiple_keys(name: str) -> bool:
    return len(CONSTRAINTS[name].parents) + bool(CONSTRAINTS[name].unique) > 1


def _validate_with_joins(
    name: str, df: DataFrame, parents: TableSource, like: DataFrame
) -> ValidationResult:
    """Scan ``like`` for hot keys, then check all constraints in a single pass over ``df``."""
    columns = CLEAN_FEEDS[name].names
    key = CONSTRAINTS[name].unique
    hot_keys = _find_hot_constraint_keys(name, like)
    df = _join_parents(name, df, parents, hot_keys).select(
        *columns, _build_reject_reason(name, columns)
    )
    if key:
        key_window = Window.partitionBy(
            key, F.isnull("reason"), salt(hot_keys[key], "seq_no")
        ).orderBy("seq_no")
        df = df.withColumn(
            "reason",
            F.coalesce(
                "reason", F.when(F.row_number().over(key_window) > 1, f"unique.{key}")
            ),
        )
    input_metrics = Observation()
    df = df.withColumn("rejected", F.isnotnull("reason").cast("int")).observe(
        input_metrics, F.count("*").alias("rows")
    )
    checked_df = materialize(df, partition_by="rejected")
    accepted_df = checked_df.filter("rejected = 0").select(*columns)
    rejected_df = checked_df.filter("rejected = 1").drop("rejected")
    if key and hot_keys[key] is not None:
        # A hot key still has one row per salt, so deduplicate across salts.
        duplicates_df = find_duplicates(
            accepted_df.filter(hot_keys[key]), [key], "seq_no"
        ).selectExpr(*columns, f"'unique.{key}' AS reason")
        duplicates_df = materialize(duplicates_df)
        accepted_df = lookup_join(
            accepted_df, duplicates_df.select("seq_no"), ["seq_no"], "left_anti"
        )
        rejected_df = rejected_df.union(duplicates_df)
    return ValidationResult(input_metrics.get["rows"], accepted_df, rejected_df)


def with_reject_reason(
    name: str, df: DataFrame, parents: TableSource, row_id: str
) -> DataFrame:
    """Add the reject ``reason`` to rows that have a subset of a table's columns and may have duplicate keys."""
    return _join_parents(
        name, df, parents, _find_hot_constraint_keys(name, df), row_id
    ).select(*df.columns, _build_reject_reason(name, df.columns))


def _find_hot_constraint_keys(name: str, df: DataFrame) -> dict[str, Column | None]:
    keys = [
        key for key in (*CONSTRAINTS[name].parents, CONSTRAINTS[name].unique) if key
    ]
    return dict(
        zip(
            keys,
            find_hot_keys_per_key_set(df, [[key] for key in keys], SALTING_SHARE),
            strict=True,
        )
    )


def _join_parents(
    name: str,
    df: DataFrame,
    parents: TableSource,
    hot_keys: Mapping[str, Column | None],
    row_id: str = "seq_no",
) -> DataFrame:
    for key, parent in CONSTRAINTS[name].parents.items():
        parent_keys_df = parents.table(parent).selectExpr(key, f"true AS {key}_found")
        df = salted_lookup_join(
            df, parent_keys_df, key, hot_keys[key], spread_by=row_id
        )
    return df


def _build_reject_reason(name: str, columns: Collection[str]) -> Column:
    checks = [
        (column, rule, condition)
        for (column, rule), condition in _build_violation_conditions(name).items()
        if column in columns
    ]
    cases = [
        f"WHEN {condition} THEN '{rule}.{column}'" for column, rule, condition in checks
    ]
    return F.expr(f"CASE {' '.join(cases)} END AS reason")


def _build_violation_conditions(name: str) -> dict[tuple[str, str], str]:
    """Map each (column, rule) to the SQL condition that detects a violation. Nulls violate only ``not_null``."""
    constraints = CONSTRAINTS[name]
    required = [
        column
        for column in CLEAN_FEEDS[name].names
        if column not in (*constraints.optional, "seq_no")
    ]
    checks = {(column, "not_null"): f"{column} IS NULL" for column in required}
    for column, values in constraints.allowed.items():
        checks[column, "enum"] = (
            f"lower({column}) NOT IN ({', '.join(repr(value.lower()) for value in values)})"
        )
    for column in constraints.parents:
        checks[column, "foreign_key"] = (
            f"{column} IS NOT NULL AND {column}_found IS NULL"
        )
    return checks
