"""Forecast jobs that read a weekly panel and write auto-ARIMA forecasts as CSV."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from panelcast.functions.arrays import total
from panelcast.functions.frames import null_safe_join
from panelcast.jobs.prepare import prepare_stores
from panelcast.jobs.publish import write_forecasts
from panelcast.layout import (
    FORECAST_COLUMN,
    DEFAULT_HORIZON,
    PRODUCT_LAYOUT,
    DEFAULT_SEED,
    STORE_LAYOUT,
    Layout,
)
from panelcast.operators import arima
from panelcast.operators.intermittent import forecast_croston
from panelcast.operators.quality import validate_series
from panelcast.operators.series import require_horizon
from panelcast.operators.subsets import select_first_series
from panelcast.sources.csv import read_input, write_csv
from panelcast.sources.tables import SCHEMAS, register_view, write_table
from panelcast.sources.workspace import (
    TABLE_PREFIX,
    cached,
    materialize,
    require_disjoint_paths,
)

log = logging.getLogger(__name__)


def forecast_panel(
    weeks: DataFrame,
    layout: Layout,
    output: str,
    *,
    unsound: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    start: str = "next",
    first: int | None = None,
    regressors: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    summaries: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Forecast every series in a panel, then write and return the forecasts.

    If an `unsound` path is given, series with missing values or without exactly one row per week are skipped and
    listed there with their validation errors. Otherwise a missing or duplicate date fails the job before existing
    output is modified. `first` limits a trial run to that many series, and `regressors` overrides the layout's
    regressors. `summaries` are computed per packed series and included in the returned rows, but not in the files.
    """
    require_horizon(horizon)
    if regressors is not None:
        layout = layout.with_regressors(*regressors)
    if first is not None:
        weeks = select_first_series(weeks, layout, first)
    if unsound is not None:
        invalid_series = materialize(
            validate_series(weeks, layout).filter("NOT sound").drop("sound")
        )
        n_invalid = write_csv(invalid_series, unsound)
        log.info("Listed %d series that are not sound in %s", n_invalid, unsound)
        weeks = null_safe_join(weeks, invalid_series, layout.keys, "left_anti")
    summaries = dict(summaries or {})
    fitted = arima.fit_models(weeks, layout).withColumns(summaries)
    predictions = arima.predict(fitted, layout, horizon, start=start, seed=seed)
    with cached(
        predictions.select(*layout.keys, layout.date, FORECAST_COLUMN, *summaries)
    ) as forecasts:
        return write_forecasts(forecasts, layout, output)


def forecast_store_panel(
    spark: SparkSession,
    panel: str,
    output: str,
    *,
    unsound: str | None = None,
    start: str = "last",
    cache: bool = False,
    **options,
) -> DataFrame:
    """Forecast each store in a panel read from `table:NAME` or from Parquet or CSV files.

    File inputs are registered as the view store_panel, which is cached if `cache` is set. By default the first
    forecast is labelled with the last observed week; `start="next"` labels it with the week being forecast.
    Other options are passed to `forecast_panel`.
    """
    require_disjoint_paths(spark, inputs=[panel], outputs=[output, unsound])
    panel_df = _load_panel_view(
        spark, panel, "store_weeks", "store_panel", cache, multiline=False
    )
    return forecast_panel(
        panel_df, STORE_LAYOUT, output, unsound=unsound, start=start, **options
    )


def forecast_product_panel(
    spark: SparkSession,
    panel: str,
    output: str,
    unsound: str,
    *,
    multiline: bool = True,
    cache: bool = False,
    **options,
) -> DataFrame:
    """Forecast the valid series in a product panel and report the invalid ones.

    The panel is read from `table:NAME` or from Parquet or CSV files. File inputs are registered as the view
    product_panel, which is cached if `cache` is set. Other options are passed to `forecast_panel`.
    """
    require_disjoint_paths(spark, inputs=[panel], outputs=[output, unsound])
    panel_df = _load_panel_view(
        spark, panel, "product_weeks", "product_panel", cache, multiline
    )
    return forecast_panel(panel_df, PRODUCT_LAYOUT, output, unsound=unsound, **options)


def _load_panel_view(
    spark: SparkSession, panel: str, table: str, view: str, cache: bool, multiline: bool
) -> DataFrame:
    panel_df = read_input(spark, panel, SCHEMAS[table], multiline)
    return (
        panel_df
        if str(panel).startswith(TABLE_PREFIX)
        else register_view(panel_df, view, cache)
    )


def forecast_items(
    spark: SparkSession, lines: str, output: str, *, multiline: bool = True
) -> DataFrame:
    """Forecast weekly demand per item and active store using Croston's method, and write it to a table."""
    require_disjoint_paths(spark, inputs=[lines], outputs=[output])
    schema = "date string, store_number bigint, item_number bigint, units_sold bigint"
    return write_table(
        forecast_croston(read_input(spark, lines, schema, multiline)), output
    )


def prepare_and_forecast(
    spark: SparkSession,
    lines: str,
    panel: str,
    output: str,
    *,
    horizon: int = DEFAULT_HORIZON,
    seed: int = DEFAULT_SEED,
    multiline: bool = True,
) -> DataFrame:
    """Write the panel of active stores, then read it back to forecast the following weeks.

    The returned forecasts also include `n_weeks` and `history_sales`, which summarize each series' training data.
    """
    require_horizon(horizon)
    require_disjoint_paths(spark, inputs=[lines], outputs=[panel, output])
    prepare_stores(spark, lines, panel, seed=seed, multiline=multiline)
    history_stats = {
        "n_weeks": size("series_y"),
        "history_sales": expr(total("series_y", "rint(item * 100)")) / 100,
    }
    return forecast_store_panel(
        spark,
        panel,
        output,
        horizon=horizon,
        start="next",
        seed=seed,
        summaries=history_stats,
    )
