"""Weekly panels. Weeks are identified by their start date, and a null key is treated as a separate series."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.functions.frames import collect_max_date
from panelcast.functions.numbers import sum_money
from panelcast.jobs.prepare import prepare_products, prepare_stores
from panelcast.jobs.refresh import PanelStore
from panelcast.jobs.summary import summarize_yearly_sales
from panelcast.layout import DEFAULT_HORIZON, PRODUCT_LAYOUT, STORE_LAYOUT
from panelcast.operators.invoices import parse_sale_date, weekly_sales
from panelcast.operators.promotions import with_discounts
from panelcast.operators.quality import repair_panel
from panelcast.operators.series import generate_future_features, pack_records
from panelcast.operators.subsets import select_first_series, sample_series_stratified
from panelcast.operators.weekly import (
    build_active_panel,
    build_amount_panel,
    build_complete_weeks_panel,
    weekly_totals,
    with_features,
)
from panelcast.sources.tables import (
    read_table,
    register_view,
    get_table_path,
    write_table,
)
from panelcast.sources.workspace import generate_run_path


def prepare_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store preparation job and return gap-filled weekly sales for stores active in the latest week."""
    return prepare_stores(
        spark,
        get_table_path(data_dir, "invoice_lines"),
        generate_run_path(spark, "store-panel"),
    ).rows


def prepare_product_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product preparation job and return gap-filled weekly units for brands active in the latest week."""
    lines_path = get_table_path(data_dir, "invoice_lines")
    catalog_path = get_table_path(data_dir, "product_catalog")
    return prepare_products(
        spark, lines_path, catalog_path, generate_run_path(spark, "product-panel")
    ).rows


def refresh_panel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel without the last seven days of loads, refresh it incrementally, and return the changes."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    panel_store = PanelStore(spark, generate_run_path(spark, "panel-store"))
    max_loaded_at = lines_df.agg(F.max("loaded_at")).first()[0]
    if max_loaded_at is not None:
        panel_store.refresh(
            lines_df, through=max_loaded_at - timedelta(days=7, microseconds=1)
        )
    return panel_store.refresh(lines_df, through=max_loaded_at)


def query_cached_panel(
    spark: SparkSession, data_dir: str, table: str = "sales_data"
) -> DataFrame:
    """Cache last week's panel as a temp view, replace it with this week's, and return yearly sales for both."""
    panel_df = read_table(spark, data_dir, "store_weeks")
    summaries = []
    date_col = col("date")
    max_date = collect_max_date(panel_df, "date")
    for load_no, load_filter in enumerate(
        (date_col < max_date, date_col <= max_date), 1
    ):
        register_view(panel_df.filter(load_filter), table, cache=True)
        summaries.append(
            summarize_yearly_sales(spark, table).select(
                lit(load_no).alias("load_no"), "*"
            )
        )
    return summaries[0].union(summaries[1])


def weekly_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales and the standard regressors for all stores, including closed ones, without gap filling."""
    return with_features(
        weekly_sales(read_table(spark, data_dir, "invoice_lines")).drop("n_lines"),
        STORE_LAYOUT.keys,
    )


def complete_weeks_panel(
    spark: SparkSession, data_dir: str, week_start: str = "monday"
) -> DataFrame:
    """Return a store panel that excludes an incomplete final week and is not zero-filled before a store opened."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return build_complete_weeks_panel(
        lines_df,
        STORE_LAYOUT.keys,
        parse_sale_date(),
        {"total_sales": sum_money("sale_dollars")},
        week_start,
    )


def store_category_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly sales and units for each store-category pair active in the latest week."""
    keys = ["store_number", "category"]
    categories_df = read_table(spark, data_dir, "product_catalog").select(
        "item_number", "category"
    )
    lines_df = read_table(spark, data_dir, "invoice_lines").join(
        categories_df, "item_number", "left"
    )
    measures = {
        "total_sales": sum_money("sale_dollars"),
        "base_units": F.sum("units_sold"),
    }
    return build_active_panel(
        weekly_totals(lines_df, keys, parse_sale_date(), measures).drop("n_lines"), keys
    ).drop("filled")


def supplier_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly shipment value for suppliers that shipped in the latest week."""
    return build_amount_panel(
        read_table(spark, data_dir, "lineitem"),
        "l_suppkey",
        "l_shipdate",
        "l_extendedprice",
    )


def repair_product_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product panel with duplicate, missing and misaligned weeks repaired."""
    return repair_panel(read_table(spark, data_dir, "product_weeks"), PRODUCT_LAYOUT)


def first_stores_subset(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the full history of the `count` lowest-numbered stores, for a trial run."""
    return select_first_series(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT, count
    )


def sample_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of a 10% sample of stores, stratified across four size buckets."""
    panel_df = read_table(spark, data_dir, "store_weeks").select(
        "store_number", "date", "total_sales"
    )
    return sample_series_stratified(panel_df, STORE_LAYOUT)


def pack_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store's history as one row of arrays, so later per-series runs can read it without a shuffle."""
    packed_df = pack_records(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    ).withColumnRenamed("values", "sales")
    return write_table(packed_df, generate_run_path(spark, "packed-series"))


def future_regressors(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return the future dates and regressors needed to forecast each product series."""
    return generate_future_features(
        read_table(spark, data_dir, "product_weeks"), PRODUCT_LAYOUT, horizon
    )


def promotion_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's historical and future weeks with the discount and the number of active promotions."""
    panel_df = read_table(spark, data_dir, "store_weeks").select(
        "store_number", "date", "total_sales"
    )
    return with_discounts(
        panel_df, read_table(spark, data_dir, "store_promotions"), STORE_LAYOUT
    ).drop("step")
