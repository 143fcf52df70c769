"""Distributed row numbering and ranking that avoid shuffling a whole table into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from panelcast.functions.frames import null_safe_join
from panelcast.sources.workspace import materialize

# Per the Spark docs, `monotonically_increasing_id` stores the position within the partition in this many low bits.
_POSITION_BITS = 33


def with_row_index(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Prepend a consecutive 1-based index in the given sort order, and return the result with its row count.

    Rows are range-partitioned and each partition is offset by the sizes of the preceding ones, so only
    one count per partition is collected. Sorting samples its input first, so cache expensive inputs.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    )
    partition_id = shiftright("_serial", _POSITION_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=1,
        )
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    index = partition_offset + col("_serial").bitwiseAND(2**_POSITION_BITS - 1)
    return ordered.select(index.alias(output_col), *df.columns), offsets[-1] - 1


def with_rank(
    df: DataFrame, output_col: str, group_col: str, value_col: str
) -> DataFrame:
    """Rank rows by descending `value_col` within `group_col`, like SQL RANK, without moving a whole group to one task.

    Distinct values are range-partitioned, and each partition is offset by the group's row count in the preceding ones.
    """
    order_by = desc(value_col)
    counts = (
        df.groupBy(group_col, value_col).count().repartitionByRange(group_col, order_by)
    )
    counts = materialize(counts.withColumn("_range", spark_partition_id()))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    partition_sizes = counts.groupBy(group_col, "_range").agg(
        F.sum("count").alias("count")
    )
    offsets = partition_sizes.select(
        group_col, "_range", (cumulative_count - col("count")).alias("_earlier")
    )
    local_offset = F.sum("count").over(
        Window.partitionBy(group_col, "_range").orderBy(order_by)
    ) - col("count")
    ranks = null_safe_join(counts, offsets, [group_col, "_range"]).withColumn(
        output_col, col("_earlier") + local_offset + 1
    )
    return null_safe_join(
        df, ranks.select(group_col, value_col, output_col), [group_col, value_col]
    )
