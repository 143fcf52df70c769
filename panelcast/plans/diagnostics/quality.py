"""Data quality checks and anomaly detection for panels."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.layout import PRODUCT_LAYOUT, STORE_LAYOUT
from panelcast.operators import quality
from panelcast.sources.tables import read_table


def validate_product_series(
    spark: SparkSession, data_dir: str, fail_on_missing_date: bool = False
) -> DataFrame:
    """Count the null dates, duplicate weeks, missing weeks and missing values in each product series."""
    return quality.validate_series(
        read_table(spark, data_dir, "product_weeks"),
        PRODUCT_LAYOUT,
        fail_on_missing_date,
    )


def series_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag product series that are constant or too short, and regressors that are constant within a series."""
    return quality.screen_series(
        read_table(spark, data_dir, "product_weeks"), PRODUCT_LAYOUT
    )


def zero_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store's zero-sales runs to find late starts, long inactivity and intermittent demand that would bias a model."""
    return quality.summarize_zero_runs(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def weekly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier weeks relative to each store's rolling median, which also serves as the replacement value."""
    return quality.detect_local_outliers(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def approx_weekly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of weekly sales across stores, to help detect anomalous weeks."""
    quantiles_df = quality.estimate_percentiles_by_date(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )
    return quantiles_df.selectExpr(
        "date", "percentile", "n_series AS n_stores", "total_sales"
    )
