"""Streaming tracking signals that flag stores with persistent forecast bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.numbers import is_finite
from panelcast.layout import FORECAST_COLUMN, STORE_LAYOUT
from panelcast.operators.forecast_log import (
    get_latest_per_week,
    compute_tracking_signals,
)
from panelcast.sources.change_log import ChangeLog
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import materialize, generate_run_path
from panelcast.streaming.runner import write_stream_to_change_log, read_table_stream

SIGNALS_SCHEMA = "store_number bigint, n_weeks bigint, last_date date, error_sum double, mae double, signal double, alarm boolean"


def signals_table(spark: SparkSession, root: str) -> ChangeLog:
    """Return the output table of `monitor_forecasts` under `root`."""
    return ChangeLog(spark, f"{root}/current", SIGNALS_SCHEMA, STORE_LAYOUT.keys)


def monitor_forecasts(
    weeks: DataFrame, log: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Compare each incoming week with its latest valid prior forecast and upsert the signals into `root`/current.

    The log is a snapshot taken at startup, so a long-running job selects its forecasts only once.
    """
    forecasts = get_latest_per_week(
        log.filter(is_finite(FORECAST_COLUMN) & (col("origin_date") < col("date")))
    )
    if every is not None:
        forecasts = materialize(forecasts)
    return write_stream_to_change_log(
        compute_tracking_signals(weeks, forecasts),
        root,
        signals_table(weeks.sparkSession, root),
        every,
    )


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all store-weeks against the forecast log and return each store's tracking signal."""
    weeks = read_table_stream(spark, data_dir, "store_weeks")
    log = read_table(spark, data_dir, "forecast_log")
    return monitor_forecasts(weeks, log, generate_run_path(spark, "forecast-monitor"))
