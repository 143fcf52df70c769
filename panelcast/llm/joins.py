"""Join utilities that handle skewed keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
)

NUM_SALTS = 64
MAX_BROADCAST_ROWS = 500_000


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregations: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row using a salted join, keeping only the groups that satisfy `having`.

    Unlike a window function, this does not shuffle a whole group into one partition. Aggregates are combined
    map-side and replicated only to the salts that the group uses. Adaptive query execution splits any partitions
    that are still skewed.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALTS)))
    salt_bitmask = bit_or(F.expr("shiftleft(1L, _salt)")).alias("_used")
    groups = salted.groupBy(key).agg(
        salt_bitmask, *(expr.alias(name) for name, expr in aggregations.items())
    )
    groups = groups if having is None else groups.filter(having)
    exploded = groups.withColumn("_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1))))
    salted_groups = exploded.filter(getbit("_used", col("_salt")) == 1).drop("_used")
    return salted.join(salted_groups, [key, "_salt"]).drop("_salt")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised id table if it is small enough, to avoid shuffling the documents."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids
