"""Queries that return fitted or manually configured store sales models as table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.jobs.models import save_models
from panelcast.layout import STORE_LAYOUT
from panelcast.operators.arima.fitting import fit_packed
from panelcast.operators.arima.pinned import Orders, fit_conditional_squares
from panelcast.operators.arima.settings import check_roots, score_settings
from panelcast.operators.packing import pack_series
from panelcast.operators.regression import score_ar_orders, drop_exact_fits
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import generate_run_path


def auto_arima_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an auto-ARIMA model for each store and save the models for inspection and reuse."""
    panel = read_table(spark, data_dir, "store_weeks")
    return save_models(panel, STORE_LAYOUT, generate_run_path(spark, "models")).drop(
        "converged", "level", "trained_through"
    )


def arima_css_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(0,1,1)(0,1,1) by conditional sum of squares (CSS) to every store with more than two years of sales."""
    panel = read_table(spark, data_dir, "store_weeks")
    orders = Orders(d=1, q=1, sd=1, sq=1)
    models_df = fit_conditional_squares(
        panel,
        STORE_LAYOUT.with_regressors(),
        orders,
        min_rows=2 * STORE_LAYOUT.period + 1,
    )
    return models_df.selectExpr(
        "store_number", "ma[0] AS ma", "sma[0] AS sma", "css", "sigma2", "n_obs"
    )


def arima_exact_ml_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression with ARMA(1,1) errors by exact maximum likelihood, skipping stores that the regressors fit exactly."""
    packed_df = drop_exact_fits(
        pack_series(read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT),
        STORE_LAYOUT,
    )
    models_df = fit_packed(
        packed_df, STORE_LAYOUT, Orders(p=1, q=1, constant=True), min_rows=20
    )
    return models_df.filter(col("status") == "ok").selectExpr(
        "store_number",
        "ar[0] AS ar",
        "ma[0] AS ma",
        "constant AS intercept",
        "beta",
        "sigma2",
        "loglik",
        "n_obs",
    )


def ar_order_by_aicc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score AR models of order 0 to 5 for every store and select the best by AICc."""
    return score_ar_orders(read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT)


def arima_root_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the roots of the manually configured models against the auto-ARIMA stability criterion."""
    return check_roots(
        read_table(spark, data_dir, "model_settings"), STORE_LAYOUT.period
    )


def score_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each manually configured model on its store's history by exact likelihood and AICc, without refitting."""
    settings_df = read_table(spark, data_dir, "model_settings")
    panel = read_table(spark, data_dir, "store_weeks")
    return score_settings(settings_df, panel, STORE_LAYOUT)
