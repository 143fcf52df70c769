"""Aggregate transactions into a gap-free weekly panel.

Transactions are scanned once and partially aggregated before the shuffle, which limits skew: even a store
with a third of all rows emits only one row per week from each task. Later steps operate on the weekly
totals, where each series has at most one row per calendar week.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from panelcast.functions.dates import (
    add_weeks,
    calendar_parts,
    parse_iso_date,
    truncate_to_week,
    weeks_between,
)
from panelcast.functions.frames import collect_first_row_dates, collect_max_date
from panelcast.functions.noise import uniform_draw
from panelcast.functions.numbers import finite_or_null, null_to_zero
from panelcast.layout import NOISE_COLUMN, DEFAULT_SEED
from panelcast.sources.workspace import materialize


def weekly_totals(
    df: DataFrame,
    keys: Sequence[str],
    day: Column,
    measures: Mapping[str, Column] | None = None,
    week_start: str = "sunday",
) -> DataFrame:
    """Aggregate by key and week, returning the keys, the week as `date`, `n_lines` and the `measures`.

    Rows with a null date are dropped after aggregation by filtering on the count, because Spark would push
    a filter on the week down to the scan and parse every date twice.
    """
    agg_exprs = [measure.alias(name) for name, measure in (measures or {}).items()]
    grouped = df.withColumn("_week", truncate_to_week(day, week_start)).groupBy(
        *keys, "_week"
    )
    totals_df = grouped.agg(count("_week").alias("n_lines"), *agg_exprs)
    return totals_df.filter("n_lines > 0").withColumnRenamed("_week", "date")


def panel_bounds(df: DataFrame, start_col: str, end_col: str) -> list[Column]:
    """Return the panel's date bounds: the earliest `start_col` among rows with the latest `end_col`, and that end date."""
    return collect_first_row_dates(
        df.orderBy(desc(end_col), start_col), start_col, end_col
    )


def filter_active_series(
    weekly_df: DataFrame, keys: Sequence[str], week: Column
) -> DataFrame:
    """Return the full history of each series whose last row is in `week`, regardless of that row's amount."""
    return (
        _with_previous_and_last_week(weekly_df, keys)
        .filter(col("_last_week") == week)
        .select(*weekly_df.columns)
    )


def fill_missing_weeks(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows for missing weeks within each series' date range, with null values and `filled` set to true."""
    return _explode_gap_weeks(
        _with_previous_and_last_week(weekly_df, keys), keys, start=col("date")
    )


def build_active_panel(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a balanced, zero-filled panel of the series that have a row in the latest week."""
    windowed_df = materialize(_with_previous_and_last_week(weekly_df, keys))
    start, latest_week = panel_bounds(windowed_df, "date", "_last_week")
    panel = _explode_gap_weeks(
        windowed_df.filter(col("_last_week") == latest_week), keys, start
    )
    return panel.withColumns(
        {
            name: null_to_zero(name)
            for name in weekly_df.columns
            if name not in (*keys, "date")
        }
    )


def _with_previous_and_last_week(
    weekly_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the previous row's date `_previous` and the series' `_last_week`, so later steps need no further shuffle."""
    ordered_window = Window.partitionBy(*keys).orderBy("date")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return weekly_df.withColumns(
        {
            "_previous": lag("date").over(ordered_window),
            "_last_week": F.max("date").over(full_window),
        }
    )


def _explode_gap_weeks(
    windowed_df: DataFrame, keys: Sequence[str], start: Column
) -> DataFrame:
    """Insert the missing weeks before each row, back to `start` for a series' first row, without a date spine join."""
    n_missing = coalesce(
        weeks_between("_previous", "date") - 1, weeks_between(start, "date")
    )
    exploded_df = windowed_df.withColumn(
        "_offset", explode(sequence(-n_missing, lit(0)))
    )
    is_filled = col("_offset") < 0
    measure_names = windowed_df.drop(*keys, "date", "_previous", "_last_week").columns
    measure_cols = [when(~is_filled, col(name)).alias(name) for name in measure_names]
    return exploded_df.select(
        *keys,
        add_weeks("date", col("_offset")).alias("date"),
        *measure_cols,
        is_filled.alias("filled"),
    )


def build_amount_panel(
    df: DataFrame, key: str, date: str, amount_col: str
) -> DataFrame:
    """Build a weekly panel of unrounded amounts from any source. `date` names a date, timestamp or ISO string column."""
    totals_df = weekly_totals(
        df,
        [key],
        parse_iso_date(col(date)),
        {"total_sales": F.sum(finite_or_null(amount_col))},
    )
    return (
        build_active_panel(totals_df.drop("n_lines"), [key])
        .drop("filled")
        .withColumns(calendar_parts("date"))
    )


def build_complete_weeks_panel(
    df: DataFrame,
    keys: Sequence[str],
    day: Column,
    measures: Mapping[str, Column],
    week_start: str = "monday",
) -> DataFrame:
    """Return a zero-filled panel from each active series' first week through the last complete week."""
    agg_exprs = {**measures, "_last_day": F.max("_day")}
    weekly_df = materialize(
        weekly_totals(
            df.withColumn("_day", day), keys, col("_day"), agg_exprs, week_start
        )
    )
    last_complete_week = truncate_to_week(
        date_sub(collect_max_date(weekly_df, "_last_day"), 6), week_start
    )
    complete_weeks_df = weekly_df.filter(col("date") <= last_complete_week).select(
        *keys, "date", *measures
    )
    panel = fill_missing_weeks(
        filter_active_series(complete_weeks_df, keys, last_complete_week), keys
    )
    return panel.withColumns({name: null_to_zero(name) for name in measures})


def with_features(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    share_noise: Column | None = None,
    date: str = "date",
) -> DataFrame:
    """Add the standard regressors: the date's day, month and year, and a uniform noise column.

    Noise is drawn per row, except that rows matching the `share_noise` condition all get the same value.
    """
    noise = uniform_draw(seed, *keys, col(date))
    if share_noise is not None:
        noise = when(share_noise, uniform_draw(seed)).otherwise(noise)
    return df.withColumns({**calendar_parts(date), NOISE_COLUMN: noise})


def build_feature_panel(
    weekly_df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    fill_noise: str = "shared",
) -> DataFrame:
    """Build the forecast input panel from weekly totals: keep active series, fill gaps and add the standard regressors.

    With `fill_noise="shared"`, all filled weeks get the same noise value, which lets a model distinguish them
    from observed weeks; `"per_row"` avoids this leakage.
    """
    if fill_noise not in ("shared", "per_row"):
        raise ValueError(
            f"fill_noise must be 'shared' or 'per_row', not {fill_noise!r}"
        )
    share_noise = col("filled") if fill_noise == "shared" else None
    return with_features(
        build_active_panel(weekly_df.drop("n_lines"), keys), keys, seed, share_noise
    ).drop("filled")


def build_weekly_panel(
    df: DataFrame,
    keys: Sequence[str],
    day: Column,
    measures: Mapping[str, Column],
    *,
    week_start: str = "sunday",
    seed: int = DEFAULT_SEED,
    fill_noise: str = "shared",
) -> DataFrame:
    """Prepare transactions for forecasting: `weekly_totals` followed by `build_feature_panel`."""
    return build_feature_panel(
        weekly_totals(df, keys, day, measures, week_start), keys, seed, fill_noise
    )
