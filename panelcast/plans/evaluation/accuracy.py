"""Accuracy queries for backtests and issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.layout import STORE_LAYOUT
from panelcast.operators.arima.backtest import backtest
from panelcast.operators.baselines import backtest_baselines
from panelcast.operators.forecast_log import (
    compute_accuracy_by_step,
    compute_accuracy_by_store,
    get_issued_forecasts,
    compute_revisions,
)
from panelcast.sources.tables import read_table


def rolling_backtest_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reselect and refit each store's model at three rolling origins, and return its forecasts alongside actuals."""
    return backtest(read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT)


def rolling_origin_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four baseline methods at every past origin and identify the best for each store."""
    return backtest_baselines(read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT)


def forecast_accuracy_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store's issued forecasts against actual sales."""
    forecasts_df = get_issued_forecasts(read_table(spark, data_dir, "forecast_log"))
    return compute_accuracy_by_store(
        forecasts_df, read_table(spark, data_dir, "store_weeks")
    )


def forecast_accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of issued forecasts at each horizon step and compare it with the naive baseline."""
    forecasts_df = get_issued_forecasts(read_table(spark, data_dir, "forecast_log"))
    return compute_accuracy_by_step(
        forecasts_df, read_table(spark, data_dir, "store_weeks")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast revisions between consecutive runs for each store and week."""
    return compute_revisions(
        get_issued_forecasts(read_table(spark, data_dir, "forecast_log"))
    )
