"""Input table schemas and helpers for reading and writing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelcast.sources.workspace import Folder

SCHEMAS = {
    "invoice_lines": (
        "line_id bigint, date string, store_number bigint, store_name string, item_number bigint, units_sold int, "
        "unit_price double, sale_dollars double, remark string, loaded_at timestamp_ntz"
    ),
    "export_lines": "file_name string, line_no int, line string",
    "store_weeks": (
        "store_number bigint, date date, total_sales double, day int, month int, year int, random_number double"
    ),
    "product_weeks": (
        "unique_id string, date date, base_units double, day int, month int, year int, random_number double"
    ),
    "forecast_log": "store_number bigint, origin_date date, date date, fc_base_units double, written_at timestamp_ntz",
    "model_settings": (
        "setting_id bigint, store_number bigint, horizon int, d int, sd int, ar array<double>, ma array<double>, "
        "sar array<double>, sma array<double>, intercept double, "
        "beta struct<day: double, month: double, year: double, random_number: double>"
    ),
    "store_promotions": "promo_id bigint, store_number bigint, start_date date, end_date date, discount_pct double",
    "store_directory": "store_number bigint, store_name string, city string, county string",
    "product_catalog": (
        "item_number bigint, item_description string, brand string, category string, pack int, list_price double"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).filter("false")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from a Parquet folder, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table, overwriting by default, and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register `df` as a temp view and return the view.

    Any existing view with that name is replaced and uncached. With `cache`, the view is eagerly cached in executor
    memory; partitions that do not fit spill to disk, and lost partitions are recomputed from the source.
    """
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    df.createTempView(name)
    if cache:
        spark.table(name).cache().count()
    return spark.table(name)
