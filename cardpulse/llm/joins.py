"""Salted and broadcast join helpers for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of salt values per join key: one for each bit of a long.
SALTS = 64

#: Maximum number of ids to broadcast, about 30 MB as a hash table.
BROADCAST_IDS = 1_000_000


def _salt(spread_by: str) -> Column:
    return F.pmod(F.hash(spread_by), F.lit(SALTS))


def salt_bitmask(spread_by: str) -> Column:
    """Aggregate the salt values present in a group into the ``salts`` bitmask required by :func:`join_salted`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(spread_by))
    ).alias("salts")


def join_salted(
    rows: DataFrame, groups_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join group-level columns onto ``rows``, salting the join key to spread skewed keys across partitions.

    ``groups_df`` must have one row per key and include :func:`salt_bitmask`. It is replicated only for the salts in
    use, so it never has more rows than ``rows``. Adaptive query execution can split the join further, because both
    sides come directly from a shuffle.
    """
    active_salts = F.filter(
        F.sequence(F.lit(0), F.lit(SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    replicated_df = groups_df.withColumn("salt", F.explode(active_salts)).drop("salts")
    return (
        rows.withColumn("salt", _salt(spread_by))
        .join(replicated_df, [key, "salt"])
        .drop("salt")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count ``ids`` and add a broadcast hint if it is within ``BROADCAST_IDS``; larger inputs use a shuffle join."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
