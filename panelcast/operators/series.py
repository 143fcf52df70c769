"""Utilities for sorting, repartitioning, packing and extending the series in a panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from panelcast.functions.dates import add_weeks
from panelcast.functions.numbers import is_constant, is_finite, round_to_cents
from panelcast.layout import DEFAULT_HORIZON, DEFAULT_SEED, Layout
from panelcast.operators.weekly import with_features
from panelcast.session import is_local


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key, using the default parallelism or, on a cluster, the shuffle partition count if larger.

    The count is explicit because adaptive query execution (AQE) sizes partitions by bytes and would coalesce
    small but slow-to-fit series into a few tasks. Call this before any window over the same keys; otherwise
    Spark removes the repartition as redundant and coalesces the partitions anyway.
    """
    spark = df.sparkSession
    shuffle_partitions = (
        0 if is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def collect_sorted_by_date(layout: Layout, *cols: Column | str) -> Column:
    """Aggregate a series into a sorted array of (date, cols...) structs. Requires one row per date."""
    return sort_array(collect_list(struct(col(layout.date).alias("date"), *cols)))


def regressor_vector(layout: Layout) -> Column:
    """Return a row's regressors as an array, in the layout's order."""
    return array(*(col(name).cast("double") for name in layout.regressors)).cast(
        "array<double>"
    )


def pack_records(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per series with its length `n_obs` and date-sorted `dates`, `values` and `regressors` arrays."""
    sorted_records = collect_sorted_by_date(
        layout, layout.target, regressor_vector(layout).alias("regressors")
    )
    return (
        panel.groupBy(*layout.keys)
        .agg(sorted_records.alias("weeks"))
        .select(
            *layout.keys,
            size("weeks").alias("n_obs"),
            col("weeks.date").alias("dates"),
            col("weeks")[layout.target].alias("values"),
            "weeks.regressors",
        )
    )


def average_per_date(panel: DataFrame, layout: Layout) -> DataFrame:
    """Average the target per series and date, which bounds series length. Null dates and non-finite values are dropped."""
    valid_df = panel.filter(col(layout.date).isNotNull() & is_finite(layout.target))
    mean = when(is_constant(layout.target), F.min(layout.target)).otherwise(
        avg(layout.target)
    )
    return valid_df.groupBy(*layout.keys, layout.date).agg(mean.alias(layout.target))


def with_time_index(panel: DataFrame, layout: Layout) -> DataFrame:
    """Add the row number `t` within each series and the position `season` within the seasonal period, both 1-based."""
    t = row_number().over(layout.in_time_order())
    return panel.withColumn("t", t).withColumn(
        "season", (col("t") - 1) % layout.period + 1
    )


def with_differences(panel: DataFrame, layout: Layout) -> DataFrame:
    """Add the target differences `diff_1`, `diff_<period>` and `diff_both`, rounded to cents. Lags are row-based."""
    value = col(layout.target)
    period = layout.period
    lagged = {
        lag: F.lag(value, lag).over(layout.in_time_order())
        for lag in (1, period, period + 1)
    }
    return panel.withColumns(
        {
            "diff_1": round_to_cents(value - lagged[1]),
            f"diff_{period}": round_to_cents(value - lagged[period]),
            "diff_both": round_to_cents(
                (value - lagged[period]) - (lagged[1] - lagged[period + 1])
            ),
        }
    )


def require_horizon(horizon: int) -> int:
    """Return the horizon, or raise ValueError if it is below 1."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1 week, not {horizon}")
    return horizon


def explode_forecast_steps(horizon: int) -> Column:
    """Generate one row for each `step` from 1 through the horizon."""
    return explode(sequence(lit(1), lit(require_horizon(horizon)))).alias("step")


def step_date(start: str = "next") -> Column:
    """Return the date of a forecast `step`. Step 1 is the week after `last_date`, or `last_date` if `start="last"`."""
    if start not in ("next", "last"):
        raise ValueError(f"start must be 'next' or 'last', not {start!r}")
    return add_weeks("last_date", col("step") - int(start == "last"))


def generate_future_weeks(
    panel: DataFrame,
    layout: Layout,
    horizon: int = DEFAULT_HORIZON,
    start: str = "next",
) -> DataFrame:
    """Return the keys, `step` and date of each week to forecast. Series with only null dates are omitted."""
    last_dates = (
        panel.filter(col(layout.date).isNotNull())
        .groupBy(*layout.keys)
        .agg(F.max(layout.date).alias("last_date"))
    )
    return last_dates.select("*", explode_forecast_steps(horizon)).select(
        *layout.keys, "step", step_date(start).alias(layout.date)
    )


def generate_future_features(
    panel: DataFrame,
    layout: Layout,
    horizon: int = DEFAULT_HORIZON,
    start: str = "next",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the output of `generate_future_weeks` with the standard regressors, as columns and as a `regressors` array."""
    future_df = with_features(
        generate_future_weeks(panel, layout, horizon, start),
        layout.keys,
        seed,
        date=layout.date,
    )
    return future_df.withColumn("regressors", regressor_vector(layout))
