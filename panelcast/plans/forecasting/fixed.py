"""Forecasting queries that do not require an ARIMA order search."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from statistics import fmean

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.forecast import forecast_items
from panelcast.jobs.models import forecast_pooled
from panelcast.layout import (
    FORECAST_COLUMN,
    DEFAULT_HORIZON,
    PRODUCT_LAYOUT,
    STORE_LAYOUT,
)
from panelcast.operators.arima.fitting import fit_models
from panelcast.operators.arima.pinned import Orders
from panelcast.operators.arima.prediction import forecast_with_ar1_errors, predict
from panelcast.operators.arima.settings import forecast_with_settings
from panelcast.operators.baselines import forecast_baselines
from panelcast.operators.grouped import apply_per_series
from panelcast.operators.series import average_per_date
from panelcast.sources.tables import read_table, get_table_path
from panelcast.sources.workspace import generate_run_path

YEARLY_DRIFT = Orders(sd=1, constant=True)


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every product series with the mean, naive, drift and seasonal naive baselines."""
    return forecast_baselines(
        average_per_date(read_table(spark, data_dir, "product_weeks"), PRODUCT_LAYOUT),
        PRODUCT_LAYOUT,
    )


def arima_forecast(
    spark: SparkSession, data_dir: str, orders: Orders = YEARLY_DRIFT
) -> DataFrame:
    """Forecast every store with the same ARIMA orders, defaulting to seasonal naive with drift.

    `basis` distinguishes model forecasts from fallbacks for series that are constant or too short for these orders.
    """
    layout = STORE_LAYOUT.with_regressors()
    forecasts_df = predict(
        fit_models(read_table(spark, data_dir, "store_weeks"), layout, orders), layout
    )
    return forecasts_df.select("store_number", "date", FORECAST_COLUMN, "basis")


def forecast_store_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item forecast job, which uses Croston's method to forecast weekly demand per item and active store."""
    return forecast_items(
        spark,
        get_table_path(data_dir, "invoice_lines"),
        generate_run_path(spark, "item-forecasts"),
    )


def forecast_ar1_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and forecast a regression with AR(1) errors for every store."""
    return forecast_with_ar1_errors(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def forecast_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the manually configured models without refitting, using each model's own horizon."""
    settings_df = read_table(spark, data_dir, "model_settings")
    panel = read_table(spark, data_dir, "store_weeks")
    return forecast_with_settings(settings_df, panel, STORE_LAYOUT)


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every product series, regardless of length, with one pooled regression trained on all series."""
    panel = read_table(spark, data_dir, "product_weeks")
    return forecast_pooled(
        panel, PRODUCT_LAYOUT, generate_run_path(spark, "pooled-model")
    )


def apply_series_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pandas function `recursive_average` to every product series."""
    panel = average_per_date(
        read_table(spark, data_dir, "product_weeks"), PRODUCT_LAYOUT
    )
    schema = f"step int, date date, {FORECAST_COLUMN} double"
    return apply_per_series(
        panel,
        PRODUCT_LAYOUT,
        recursive_average,
        schema,
        horizon=DEFAULT_HORIZON,
        window=8,
        average=fmean,
    )


def recursive_average(
    series: pd.DataFrame,
    horizon: int,
    window: int,
    average: Callable[[Sequence[float]], float],
) -> pd.DataFrame | None:
    """Forecast each week as the moving average of the previous `window` values, including earlier forecasts."""
    if len(series) < window:
        return None
    values = series[PRODUCT_LAYOUT.target].tolist()
    last_date = series["date"].iloc[-1]
    steps = range(1, horizon + 1)
    for _ in steps:
        values.append(average(values[-window:]))
    dates = [last_date + timedelta(weeks=step) for step in steps]
    return pd.DataFrame(
        {"step": steps, "date": dates, FORECAST_COLUMN: values[-horizon:]}
    )
