"""Auto-ARIMA forecasts: regression with seasonal ARIMA errors, with orders selected per series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, element_at

from panelcast.functions.numbers import null_to_zero
from panelcast.jobs.forecast import (
    forecast_product_panel,
    forecast_store_panel,
    prepare_and_forecast,
)
from panelcast.jobs.models import forecast_from_models, save_models
from panelcast.jobs.resumable import ResumableForecastRun
from panelcast.layout import (
    CALENDAR_COLUMNS,
    FORECAST_COLUMN,
    DEFAULT_HORIZON,
    PRODUCT_LAYOUT,
    STORE_LAYOUT,
)
from panelcast.operators import arima
from panelcast.operators.arima.backtest import with_age
from panelcast.operators.arima.gaps import estimate_missing_weeks
from panelcast.operators.hierarchy import (
    compute_base_forecasts,
    build_node_series,
    reconcile_forecasts,
)
from panelcast.operators.promotions import with_discounts
from panelcast.sources.tables import read_table, get_table_path
from panelcast.sources.workspace import materialize, generate_run_path


def forecast_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store forecast job. The first forecast step is labelled with the store's last observed week."""
    return forecast_store_panel(
        spark,
        get_table_path(data_dir, "store_weeks"),
        generate_run_path(spark, "store-forecasts"),
    )


def forecast_products(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Run the product forecast job, which forecasts valid series and reports invalid ones."""
    panel_path = get_table_path(data_dir, "product_weeks")
    output_dir = generate_run_path(spark, "product-forecasts")
    return forecast_product_panel(
        spark,
        panel_path,
        f"{output_dir}/forecasts",
        f"{output_dir}/unsound",
        horizon=horizon,
    )


def invoices_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job that builds a panel from raw invoice lines and forecasts every active store."""
    output_dir = generate_run_path(spark, "invoice-forecasts")
    return prepare_and_forecast(
        spark,
        get_table_path(data_dir, "invoice_lines"),
        f"{output_dir}/panel",
        f"{output_dir}/forecasts",
    )


def resumable_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all stores in two attempts: the first stops after one chunk, and the second resumes and completes the run."""
    panel = read_table(spark, data_dir, "store_weeks")
    run = ResumableForecastRun(
        spark, generate_run_path(spark, "resumable-run"), STORE_LAYOUT, chunks=2
    )
    run.start(panel, max_chunks=1)
    run.start(panel)
    return run.forecasts()


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every store with 80% and 95% prediction intervals."""
    forecasts_df = arima.predict(
        arima.fit_models(read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT),
        STORE_LAYOUT,
    )
    return arima.with_intervals(forecasts_df).select(
        "store_number", "date", FORECAST_COLUMN, "lo_80", "hi_80", "lo_95", "hi_95"
    )


def forecast_with_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every store with planned discounts replacing the noise regressor. `lift` is the effect per percentage point."""
    layout = STORE_LAYOUT.with_regressors(*CALENDAR_COLUMNS, "discount_pct")
    panel = read_table(spark, data_dir, "store_weeks")
    promotions_df = read_table(spark, data_dir, "store_promotions")
    weekly_df = materialize(with_discounts(panel, promotions_df, layout))
    future_discounts_df = weekly_df.filter("step > 0").select(
        "store_number", "step", "discount_pct"
    )
    forecasts_df = arima.predict(
        arima.fit_models(weekly_df.filter("step = 0"), layout),
        layout,
        future=future_discounts_df,
    )
    lift = null_to_zero(element_at("beta", -1))
    return forecasts_df.select(
        "store_number", "date", "discount_pct", lift.alias("lift"), FORECAST_COLUMN
    )


def forecast_from_saved_models(
    spark: SparkSession, data_dir: str, age: int = 4, min_rows: int = 20
) -> DataFrame:
    """Fit and save models with each store's last `age` weeks held out, then use them to forecast from the full history."""
    panel = read_table(spark, data_dir, "store_weeks")
    models_path = generate_run_path(spark, "models")
    train_df = (
        with_age(panel, STORE_LAYOUT)
        .filter(col("age") >= age)
        .withColumn("n", count("*").over(STORE_LAYOUT.all_rows()))
    )
    save_models(train_df.filter(col("n") >= min_rows), STORE_LAYOUT, models_path)
    return (
        forecast_from_models(panel, STORE_LAYOUT, models_path)
        .filter("basis != 'no_model'")
        .drop("basis")
    )


def forecast_with_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the product series, treating missing weeks as unobserved, and impute those weeks."""
    return estimate_missing_weeks(
        read_table(spark, data_dir, "product_weeks"), PRODUCT_LAYOUT
    )


def forecast_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store, each county and the total independently, then reconcile the forecasts across the hierarchy."""
    nodes_df = build_node_series(
        read_table(spark, data_dir, "store_weeks"),
        read_table(spark, data_dir, "store_directory"),
    )
    return reconcile_forecasts(compute_base_forecasts(nodes_df)).withColumnRenamed(
        "tier", "level"
    )
