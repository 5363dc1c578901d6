"""Filter customers by consent to scoring and maintain the opt-out registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.dedup import last_per_key
from cardpulse.operators.skew import lookup_join

REGISTRY_COLUMNS = (
    "customer_id",
    "opt_out_id",
    "opted_out_at",
    "opt_out_channel",
    "reinstated_at",
)


def get_consenting_customers(customers: DataFrame) -> DataFrame:
    """Return the customers who consent to scoring. A null ``opted_out`` does not count as consent."""
    return customers.filter("opted_out = 0")


def filter_by_consent(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep only the rows that belong to a consenting customer."""
    return lookup_join(
        df,
        get_consenting_customers(customers).select("customer_id"),
        ["customer_id"],
        "left_semi",
    )


def opt_out_registry(customers: DataFrame) -> DataFrame:
    """Build a registry entry for each customer who opted out at sign-up, which always happens in the app."""
    return customers.filter("opted_out = 1").selectExpr(
        "customer_id",
        "cast(created_at AS timestamp_ntz) AS opted_out_at",
        "'app' AS opt_out_channel",
        "cast(NULL AS timestamp_ntz) AS reinstated_at",
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest version of each opt-out request, with a rejection ``reason`` that is null if it is valid."""
    reason = "CASE WHEN customer_id IS NULL THEN 'missing_customer' WHEN opted_out_at IS NULL THEN 'missing_time' END"
    return last_per_key(requests, ["opt_out_id"]).withColumn("reason", F.expr(reason))


def to_registry_entries(df: DataFrame) -> DataFrame:
    """Project sign-up entries or requests to the merged registry schema. Sign-up entries get a null ``opt_out_id``."""
    if "opt_out_id" not in df.columns:
        df = df.withColumn("opt_out_id", F.lit(None).cast("bigint"))
    return df.selectExpr(*REGISTRY_COLUMNS, "reinstated_at IS NULL AS is_blocked")


def merge_requests(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert valid requests from :func:`get_latest_requests` into the registry, keeping each customer's latest entry.

    A request's latest version replaces any entry created from an earlier one. Ties on ``opted_out_at``
    prefer a request over a sign-up entry, then the higher id.
    """
    updates = to_registry_entries(requests.filter("reason IS NULL"))
    unchanged = lookup_join(
        to_registry_entries(registry),
        updates.select("opt_out_id"),
        ["opt_out_id"],
        "left_anti",
    )
    return last_per_key(
        unchanged.unionByName(updates),
        ["customer_id"],
        order=["opted_out_at", "opt_out_id"],
    )


def get_blocked_customers(registry: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest opt-out is still active."""
    return registry.filter("is_blocked").select("customer_id")


def get_reinstated_customers(registry: DataFrame) -> DataFrame:
    """Return the ids of customers who have revoked their latest opt-out."""
    return registry.filter("NOT is_blocked").select("customer_id")
