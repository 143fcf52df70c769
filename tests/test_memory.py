"""Tests that memory usage per task and Python worker stays bounded as the number of series grows."""

import mmap
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.blocks import apply_block_kernel
from panelcast.layout import STORE_LAYOUT
from panelcast.operators.packing import SERIES_INPUTS, pack_series
from panelcast.session import ARROW_BATCH_BYTES_KEY, limit_arrow_batch_size

WEEKS = 250


def store_panel(
    spark: SparkSession, n_stores: int, sales: str = "double(id)"
) -> DataFrame:
    weekly_df = spark.range(n_stores * WEEKS).selectExpr(
        f"id div {WEEKS} AS store_number",
        f"date_add('2020-01-05', int(id % {WEEKS}) * 7) AS date",
        f"{sales} AS total_sales",
    )
    return weekly_df.selectExpr(
        "*",
        "day(date) day",
        "month(date) month",
        "year(date) year",
        "0.5d random_number",
    )


def get_block_sizes(panel_df: DataFrame, **options) -> list[int]:
    """Return, for each series, the number of series in its block when all run in a single task."""

    def count_series(block):
        return {"size": np.full(len(block.n), len(block.n))}

    sizes_df = (
        pack_series(panel_df, STORE_LAYOUT)
        .coalesce(1)
        .select(apply_block_kernel(count_series, SERIES_INPUTS, "size long", **options))
    )
    return [row[0].size for row in sizes_df.collect()]


def test_series_per_arrow_batch_is_bounded(spark):
    batch_sizes = get_block_sizes(
        store_panel(spark.newSession(), 1000), block_steps=10**9
    )
    assert len(batch_sizes) == 1000 and 128 <= max(batch_sizes) <= 400


def test_smallest_arrow_batch_limit_applies_unless_user_configured(spark):
    session = spark.newSession()
    for size, expected in ((2000, "2000"), (1000, "1000"), (3000, "1000")):
        limit_arrow_batch_size(session, size)
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == expected
    session.conf.set(ARROW_BATCH_BYTES_KEY, "16m")
    limit_arrow_batch_size(session, 500)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "16m"


def test_series_with_missing_values_use_smaller_blocks(spark):
    assert get_block_sizes(store_panel(spark.newSession(), 128)) == [128] * 128
    with_nulls_df = store_panel(
        spark.newSession(), 128, sales=f"if(id % {WEEKS} = 100, NULL, double(id))"
    )
    assert get_block_sizes(with_nulls_df) == [16] * 128


def test_worker_releases_scratch_memory_between_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    retained_arrays = []

    def get_rss_mb():
        return np.array(
            [int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20]
        )

    def allocate_scratch_memory(block):
        rss_before = get_rss_mb()
        scratch = [np.ones(4096) for _ in range(4096)]
        # Retain a few arrays across the 128 MB so fragmentation stops the allocator from trimming the heap automatically.
        retained_arrays.extend(scratch[::-256])
        return {"before": rss_before, "peak": get_rss_mb()}

    series_df = spark.range(2, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS y"
    )
    first_batch, second_batch = (
        row[0]
        for row in series_df.select(
            apply_block_kernel(allocate_scratch_memory, ["y"], "before long, peak long")
        ).collect()
    )
    assert second_batch.before < first_batch.peak - 100
