"""Intermediate tables from the preparation and forecasting steps, for debugging results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_add

from panelcast.functions.frames import collect_max_date
from panelcast.layout import STORE_LAYOUT
from panelcast.operators.invoices import weekly_sales
from panelcast.operators.quality import require_dates
from panelcast.operators.series import generate_future_weeks
from panelcast.operators.weekly import build_active_panel, filter_active_series
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import materialize


def active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed weeks for stores active in the latest week, before gap filling."""
    weekly_df = materialize(weekly_sales(read_table(spark, data_dir, "invoice_lines")))
    return filter_active_series(
        weekly_df, STORE_LAYOUT.keys, collect_max_date(weekly_df, "date")
    )


def week_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and zero-filled store counts for each week in the store panel."""
    panel_df = build_active_panel(
        weekly_sales(read_table(spark, data_dir, "invoice_lines")), STORE_LAYOUT.keys
    )
    return panel_df.groupBy("date").agg(
        count("*").alias("n_stores"), count_if("filled").alias("n_filled")
    )


def series_last_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's row count and last date (the forecast origin). A missing date raises an error."""
    by_store = require_dates(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    ).groupBy("store_number")
    return by_store.agg(count("*").alias("n_rows"), F.max("date").alias("last_date"))


def future_dates_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each `date` in the store job's output, which starts at the last observed week, to the week it forecasts."""
    labels_df = generate_future_weeks(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT, start="last"
    )
    return labels_df.withColumn("forecast_week", date_add("date", 7))
