"""Select or sample complete series for trial runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, ceil, col, expr

from panelcast.functions.frames import null_safe_join
from panelcast.functions.noise import uniform_draw
from panelcast.functions.numbers import sum_money
from panelcast.layout import DEFAULT_SEED, Layout
from panelcast.operators.ranking import with_row_index


def select_first_series(panel: DataFrame, layout: Layout, n_series: int) -> DataFrame:
    """Return all rows of the first `n_series` series in ascending key order, nulls last."""
    selected_keys = (
        panel.select(*layout.keys)
        .distinct()
        .orderBy(*map(asc_nulls_last, layout.keys))
        .limit(n_series)
    )
    return null_safe_join(panel, selected_keys, layout.keys, "left_semi")


def sample_series_stratified(
    panel: DataFrame,
    layout: Layout,
    downsample_factor: int = 10,
    n_strata: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample complete series from equal-sized strata of total sales, and add a `stratum` column.

    A stratum of m series yields exactly ceil(m / downsample_factor) series. Both the sales ranking and the
    random ordering within strata use distributed sorts, so no stratum has to fit in a single task.
    """
    totals_df = panel.groupBy(*layout.keys).agg(sum_money(layout.target).alias("size"))
    key_order = [asc_nulls_last(key) for key in layout.keys]
    ranked_df, n_series = with_row_index(totals_df, "rank", "size", *key_order)
    stratified_df = ranked_df.select(
        *layout.keys,
        expr(f"int(1 + {n_strata} * (rank - 1) div {n_series})").alias("stratum"),
    )
    randomized_df, _ = with_row_index(
        stratified_df, "place", "stratum", uniform_draw(seed, *layout.keys), *key_order
    )

    lower_bound, upper_bound = (
        ceil((col("stratum").cast("long") - offset) * n_series / n_strata)
        for offset in (1, 0)
    )
    sampled_df = randomized_df.filter(
        col("place") - lower_bound
        <= ceil((upper_bound - lower_bound) / downsample_factor)
    )
    return null_safe_join(panel, sampled_df.drop("place"), layout.keys)
