"""Deduplication and evaluation of the forecast log, which may contain failed, incomplete and rewritten runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    grouping,
    lag,
    lit,
    max_by,
    rank,
    sqrt,
    struct,
    try_divide,
    when,
)

from panelcast.functions.dates import weeks_between
from panelcast.functions.frames import null_safe_join
from panelcast.functions.numbers import finite_or_null, is_finite
from panelcast.layout import FORECAST_COLUMN, DEFAULT_HORIZON, STORE_LAYOUT

RUN_KEYS = ("origin_date", "store_number", "written_at")
STORE_WEEK_KEYS = ("store_number", "date")


def get_issued_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest written forecast per store, origin and date, dropping it if it is null or non-finite."""
    latest = log.groupBy("store_number", "origin_date", "date").agg(
        max_by(FORECAST_COLUMN, "written_at").alias(FORECAST_COLUMN)
    )
    return latest.filter(is_finite(FORECAST_COLUMN))


def get_latest_per_week(log: DataFrame) -> DataFrame:
    """Return the latest row per store and date, by origin and then write time, with the row count as `n_runs`."""
    latest = F.max(struct("origin_date", "written_at", FORECAST_COLUMN)).alias("newest")
    return (
        log.groupBy(*STORE_WEEK_KEYS)
        .agg(latest, count("*").alias("n_runs"))
        .select(*STORE_WEEK_KEYS, "newest.*", "n_runs")
    )


def get_latest_runs(log: DataFrame) -> DataFrame:
    """Return the dates and forecasts of each store's latest run, even if incomplete. Non-finite values become null."""
    recency_window = Window.partitionBy("store_number").orderBy(
        desc("origin_date"), desc("written_at")
    )
    ranked = get_latest_per_week(log).withColumn("rank", rank().over(recency_window))
    return ranked.filter("rank = 1").select(
        *STORE_WEEK_KEYS, finite_or_null(FORECAST_COLUMN).alias(FORECAST_COLUMN)
    )


def with_completeness(log: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Deduplicate the log and flag runs as `complete` if they have exactly `horizon` rows, all finite."""
    run_window = Window.partitionBy(*RUN_KEYS)
    is_complete = (count("*").over(run_window) == horizon) & bool_and(
        is_finite(FORECAST_COLUMN)
    ).over(run_window)
    return (
        log.select(*RUN_KEYS, "date", FORECAST_COLUMN)
        .distinct()
        .withColumn("complete", is_complete)
    )


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Compare each row of `get_issued_forecasts` with the previous origin's forecast for the same store and date."""
    origin_window = Window.partitionBy(*STORE_WEEK_KEYS).orderBy("origin_date")
    revision = col(FORECAST_COLUMN) - col("previous_units")
    with_previous = forecasts.select(
        *STORE_WEEK_KEYS,
        "origin_date",
        lag("origin_date").over(origin_window).alias("previous_origin"),
        FORECAST_COLUMN,
        lag(FORECAST_COLUMN).over(origin_window).alias("previous_units"),
    )
    revision_columns = {
        "revision": revision,
        "revision_share": try_divide(revision, F.abs("previous_units")),
    }
    return with_previous.filter("previous_origin IS NOT NULL").withColumns(
        revision_columns
    )


def roll_up_forecasts(forecasts: DataFrame, store_directory: DataFrame) -> DataFrame:
    """Sum the output of `get_issued_forecasts` per origin and date, at `level` 'county' and 'total'."""
    group_keys = ["origin_date", "date"]
    with_county = forecasts.join(
        store_directory.select("store_number", "county"), "store_number", "left"
    )
    totals = with_county.groupingSets(
        [[*group_keys, "county"], group_keys], *group_keys, "county"
    ).agg(
        when(grouping("county") == 1, "total").otherwise("county").alias("level"),
        F.sum(FORECAST_COLUMN).alias(FORECAST_COLUMN),
        count("*").alias("n_stores"),
    )
    return totals.select(*group_keys, "level", "county", FORECAST_COLUMN, "n_stores")


def compute_accuracy_by_store(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Score the output of `get_issued_forecasts` against actuals: `bias`, `mae`, `rmse`, `wape` and `mase` per store.

    `mase` is the MAE divided by the store's mean absolute year-over-year change in sales.
    """
    yearly_change = F.abs(
        col("total_sales")
        - lag("total_sales", STORE_LAYOUT.period).over(STORE_LAYOUT.in_time_order())
    )
    scales = (
        panel.withColumn("change", yearly_change)
        .groupBy("store_number")
        .agg(avg("change").alias("scale"))
    )
    error = col(FORECAST_COLUMN) - col("total_sales")
    scores = _join_actuals(forecasts, panel).groupBy("store_number")
    scores = scores.agg(
        count("*").alias("n_pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        _share_of_sales(F.abs(error)).alias("wape"),
    )
    return (
        null_safe_join(scores, scales, STORE_LAYOUT.keys)
        .withColumn("mase", try_divide("mae", "scale"))
        .drop("scale")
    )


def compute_accuracy_by_step(
    forecasts: DataFrame, panel: DataFrame, margin: float = 0.0001
) -> DataFrame:
    """Score the output of `get_issued_forecasts` per `step`, alongside a naive baseline of the origin week's sales.

    `win_share` is the fraction of forecasts whose absolute error is lower than the baseline's by more than `margin`.
    """
    naive_forecasts = panel.selectExpr(
        "store_number", "date AS origin_date", "total_sales AS naive"
    )
    joined = null_safe_join(
        _join_actuals(forecasts, panel),
        naive_forecasts,
        ["store_number", "origin_date"],
    )
    error, naive_error = (
        col(name) - col("total_sales") for name in (FORECAST_COLUMN, "naive")
    )
    return joined.groupBy(weeks_between("origin_date", "date").alias("step")).agg(
        count("*").alias("n_pairs"),
        _share_of_sales(F.abs(error)).alias("wape"),
        _share_of_sales(F.abs(naive_error)).alias("naive_wape"),
        _share_of_sales(error).alias("bias_share"),
        avg((F.abs(naive_error) - F.abs(error) > margin).cast("double")).alias(
            "win_share"
        ),
    )


def compute_tracking_signals(
    actuals: DataFrame, forecasts: DataFrame, alarm_threshold: float = 0.5
) -> DataFrame:
    """Aggregate each store's errors against batch or streaming `actuals`. Expects one forecast per store and week.

    The `signal` ranges from -1 (every forecast was too low) to 1 (every forecast was too high).
    """
    error = col(FORECAST_COLUMN) - col("total_sales")
    by_store = null_safe_join(
        actuals, forecasts.select(*STORE_WEEK_KEYS, FORECAST_COLUMN), STORE_WEEK_KEYS
    ).groupBy("store_number")
    signals = by_store.agg(
        count("*").alias("n_weeks"),
        F.max("date").alias("last_date"),
        F.sum(error).alias("error_sum"),
        avg(F.abs(error)).alias("mae"),
        try_divide(F.sum(error), F.sum(F.abs(error))).alias("signal"),
    )
    return signals.withColumn(
        "alarm", coalesce(F.round(F.abs("signal"), 6) > alarm_threshold, lit(False))
    )


def _join_actuals(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    return null_safe_join(
        forecasts, panel.select(*STORE_WEEK_KEYS, "total_sales"), STORE_WEEK_KEYS
    )


def _share_of_sales(amount: Column) -> Column:
    return try_divide(F.sum(amount), F.sum(F.abs("total_sales")))
