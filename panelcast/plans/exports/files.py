"""Ingest export files with inconsistent headers, column order and data quality."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.ingest import ingest_lines
from panelcast.operators.exports import infer_column_types, normalize_header_names
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import generate_run_path


def ingest_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a typed table, quarantine invalid lines, and return every line with its status."""
    output_dir = generate_run_path(spark, "exports")
    return ingest_lines(
        read_table(spark, data_dir, "export_lines"),
        f"{output_dir}/sales",
        f"{output_dir}/quarantine",
    )


def normalize_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's headers to the canonical column names and flag name collisions."""
    return normalize_header_names(read_table(spark, data_dir, "export_lines"))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "export_lines"))
