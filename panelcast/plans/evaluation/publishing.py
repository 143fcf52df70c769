"""Queries that publish logged forecasts for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.jobs.publish import merge_runs, read_forecasts, write_forecasts
from panelcast.layout import STORE_LAYOUT
from panelcast.operators.forecast_log import (
    get_issued_forecasts,
    get_latest_runs,
    roll_up_forecasts,
)
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import generate_run_path


def upsert_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert runs into the current forecasts table in two batches: earlier origins first, then the latest origin."""
    log_df = read_table(spark, data_dir, "forecast_log")
    output_dir = generate_run_path(spark, "current-forecasts")
    is_latest = col("origin_date") == log_df.agg(F.max("origin_date")).first()[0]
    merge_runs(log_df.filter(~is_latest), output_dir)
    return merge_runs(log_df.filter(is_latest), output_dir)


def export_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each store's latest run in the forecast jobs' output format, then read it back and return it."""
    output_dir = generate_run_path(spark, "forecast-export")
    write_forecasts(
        get_latest_runs(read_table(spark, data_dir, "forecast_log")),
        STORE_LAYOUT,
        output_dir,
    )
    return read_forecasts(spark, output_dir)


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up store forecasts to county totals and a grand total for each origin and week."""
    forecasts_df = get_issued_forecasts(read_table(spark, data_dir, "forecast_log"))
    return roll_up_forecasts(
        forecasts_df, read_table(spark, data_dir, "store_directory")
    )
