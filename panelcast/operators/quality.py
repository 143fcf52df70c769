"""Detect and repair panel data quality issues that distort models that index observations by position."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    lag,
    lit,
    percentile_approx,
    raise_error,
    size,
    sum_distinct,
    try_divide,
    when,
)

from panelcast.functions.arrays import median
from panelcast.functions.dates import calendar_parts
from panelcast.functions.frames import keys_to_json
from panelcast.functions.noise import uniform_draw
from panelcast.functions.numbers import finite_or_null, is_constant, null_to_zero
from panelcast.layout import NOISE_COLUMN, DEFAULT_SEED, Layout
from panelcast.operators.weekly import fill_missing_weeks, weekly_totals


def is_complete(layout: Layout) -> Column:
    """Return whether a row's target and regressors are all non-null and finite."""
    finite_checks = (
        f"abs(`{name}`) < double('inf')" for name in (layout.target, *layout.regressors)
    )
    return expr(f"({' AND '.join(finite_checks)}) IS TRUE")


def raise_series_error(layout: Layout, message: str) -> Column:
    """Return an expression that fails the job when evaluated, with an error identifying the row's series."""
    return raise_error(
        concat(lit("The series "), keys_to_json(layout.keys), lit(f" {message}"))
    )


def require_dates(panel: DataFrame, layout: Layout) -> DataFrame:
    """Guard the date column so that evaluating a null date raises an error identifying its series."""
    return panel.withColumn(
        layout.date,
        coalesce(layout.date, raise_series_error(layout, "has a missing date")),
    )


def validate_series(
    panel: DataFrame, layout: Layout, fail_on_missing_date: bool = False
) -> DataFrame:
    """Count each series' data quality issues and flag it as `sound` if its rows are complete, exactly one per week.

    Calendar columns that do not match the date are also counted, but do not affect `sound`. Rows are
    aggregated by date before sorting, so duplicates cannot overload a single task.
    """
    if fail_on_missing_date:
        panel = require_dates(panel, layout)
    date = col(layout.date)
    mismatches = [
        col(name) != part
        for name, part in calendar_parts(date).items()
        if name in layout.regressors
    ]
    date_counts = panel.groupBy(*layout.keys, layout.date).agg(
        count("*").alias("n_rows"),
        count_if(~is_complete(layout)).alias("missing_values"),
        count_if(reduce(or_, mismatches, lit(False))).alias("wrong_calendar"),
    )
    date_counts = date_counts.withColumn(
        "_days_apart", datediff(date, lag(date).over(layout.in_time_order()))
    )
    report = date_counts.groupBy(*layout.keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        null_to_zero(F.sum(when(date.isNull(), col("n_rows")))).alias("null_dates"),
        null_to_zero(F.sum(when(date.isNotNull(), col("n_rows") - 1))).alias(
            "repeated_dates"
        ),
        count_if(col("_days_apart") != 7).alias("bad_steps"),
        F.sum("missing_values").alias("missing_values"),
        F.sum("wrong_calendar").alias("wrong_calendar"),
    )
    return report.withColumn(
        "sound", expr("null_dates + repeated_dates + bad_steps + missing_values = 0")
    )


def repair_panel(
    panel: DataFrame, layout: Layout, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample each series to one row per week, from its first week through its last, with the standard regressors.

    Dates are truncated to Sunday, duplicates are dropped and conflicting values are averaged. Weeks without
    a value are set to 0 and flagged as `filled`; weeks without valid noise share a single random draw.
    """
    noise = col(NOISE_COLUMN)
    measures = {
        "_sum": sum_distinct(finite_or_null(layout.target)),
        "_count": count_distinct(finite_or_null(layout.target)),
        NOISE_COLUMN: F.min(when((noise >= 0) & (noise < 1), noise)),
    }
    weekly = fill_missing_weeks(
        weekly_totals(panel, layout.keys, col(layout.date), measures), layout.keys
    )
    mean = try_divide("_sum", "_count")
    return weekly.select(
        *layout.keys,
        col("date").alias(layout.date),
        null_to_zero(mean).alias(layout.target),
        mean.isNull().alias("filled"),
        *(part.alias(name) for name, part in calendar_parts("date").items()),
        coalesce(noise, uniform_draw(seed)).alias(NOISE_COLUMN),
    )


def screen_series(panel: DataFrame, layout: Layout) -> DataFrame:
    """Check each series' complete rows for constant columns and for enough observations to fit a model."""
    flagged = panel.withColumn("_complete", is_complete(layout))
    value_cols = (layout.target, *layout.regressors)
    constant_flags = {
        name: is_constant(when(col("_complete"), col(name))) for name in value_cols
    }
    constant_names = array(
        *(when(constant_flags[name], name) for name in layout.regressors)
    ).cast("array<string>")
    screened = flagged.groupBy(*layout.keys).agg(
        count_if("_complete").alias("n_obs"),
        constant_flags[layout.target].alias("constant_target"),
        array_compact(constant_names).alias("constant_regressors"),
    )
    n_terms = 1 + len(layout.regressors) - size("constant_regressors")
    n_obs = col("n_obs")
    return screened.withColumns(
        {"too_short": n_obs <= n_terms, "seasonal_allowed": n_obs > 2 * layout.period}
    )


def summarize_zero_runs(panel: DataFrame, layout: Layout) -> DataFrame:
    """Summarize each series' zeros: the count, leading run, longest later run and mean interval between nonzero values."""
    is_zero = col(layout.target) == 0
    with_run_id = panel.withColumn("_run", count_if(~is_zero).over(layout.so_far()))
    runs = with_run_id.groupBy(*layout.keys, "_run").agg(
        count("*").alias("_weeks"), count_if(is_zero).alias("_zeros")
    )
    has_started = col("_run") > 0
    n_zeros = col("_zeros")
    return runs.groupBy(*layout.keys).agg(
        F.sum("_weeks").cast("int").alias("n_weeks"),
        F.sum(n_zeros).cast("int").alias("zero_weeks"),
        null_to_zero(F.max(when(~has_started, n_zeros)))
        .cast("int")
        .alias("leading_zeros"),
        null_to_zero(F.max(when(has_started, n_zeros)))
        .cast("int")
        .alias("longest_pause"),
        avg(when(has_started, col("_weeks"))).alias("mean_interval"),
    )


def detect_local_outliers(
    panel: DataFrame,
    layout: Layout,
    half_window: int = 6,
    threshold: float = 6.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return rows more than `threshold` MADs from the rolling median over `half_window` rows on each side.

    The MAD is the series' median absolute deviation from its rolling medians, and `local_level` is the
    replacement value for the outlier. Series with a MAD of 0 have no outliers.
    """
    window_values = collect_list(layout.target).over(
        layout.in_time_order().rowsBetween(-half_window, half_window)
    )
    with_median = panel.withColumn("_neighbours", window_values).select(
        *layout.keys,
        layout.date,
        layout.target,
        expr(median("_neighbours")).alias("local_level"),
    )
    deviation = col(layout.target) - col("local_level")
    mad = col("_spread")
    return (
        with_median.withColumn(
            "_spread", F.median(F.abs(deviation)).over(layout.all_rows())
        )
        .filter((mad > 0) & (F.abs(deviation) - threshold * mad > tolerance))
        .select(*with_median.columns, (deviation / mad).alias("score"))
    )


def estimate_percentiles_by_date(
    panel: DataFrame,
    layout: Layout,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Return each date's `n_series` and approximate value per `percentile`, with relative rank error at most 1/accuracy.

    Only fixed-size summaries are shuffled, so a date's values are never sorted in a single task.
    """
    estimates = percentile_approx(
        layout.target, [percentile / 100 for percentile in percentiles], accuracy
    )
    date_stats = panel.groupBy(layout.date).agg(
        count("*").alias("n_series"), estimates.alias(layout.target)
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), layout.target)
    return date_stats.select(layout.date, "n_series", inline(pairs))
