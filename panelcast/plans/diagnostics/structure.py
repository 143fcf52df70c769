"""Regression, seasonality, stationarity and autocorrelation diagnostics for store sales."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.layout import STORE_LAYOUT
from panelcast.operators import (
    clustering,
    correlation,
    regression,
    seasonality,
    stationarity,
)
from panelcast.operators.series import with_differences, with_time_index
from panelcast.operators.stl import stl
from panelcast.sources.tables import read_table


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's calendar and noise coefficients by least squares, with standard errors."""
    return regression.estimate_coefficients(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted values of weekly sales and the residuals used by downstream tests."""
    return regression.compute_fitted_values(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def noise_regressor_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores where the noise regressor explains sales, which can happen because filled weeks share one noise value."""
    return regression.measure_noise_effect(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's time and season indices with the weekly and yearly differences of its sales."""
    panel = read_table(spark, data_dir, "store_weeks").select(
        "store_number", "date", "total_sales"
    )
    return with_differences(with_time_index(panel, STORE_LAYOUT), STORE_LAYOUT).drop(
        "total_sales"
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's sales into trend, fixed yearly seasonality and remainder using moving averages."""
    return seasonality.decompose(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's sales into trend, time-varying yearly seasonality and remainder using STL."""
    return stl(read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT)


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each store's yearly seasonal strength and select its seasonal differencing order."""
    return seasonality.measure_seasonality(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def kpss_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run KPSS level stationarity tests on each store's sales and select the differencing order."""
    return stationarity.run_kpss_tests(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def differencing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal and non-seasonal differencing orders that auto-ARIMA selects for each store."""
    return stationarity.choose_differencing(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def autocorrelations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's autocorrelations (ACF) and partial autocorrelations (PACF) for lags up to one year."""
    return correlation.compute_correlogram(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def residual_ljung_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ljung-Box autocorrelation test on each store's regression residuals to show where ARIMA errors are needed."""
    return correlation.run_ljung_box_test(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores by monthly seasonal profile to identify which can share model orders."""
    return clustering.cluster_profiles(
        clustering.build_monthly_profiles(
            read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
        )
    )
