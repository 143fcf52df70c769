"""Data quality reports on the raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import invoices
from panelcast.sources.tables import read_table


def distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stores in the invoice lines, with their row counts."""
    return invoices.count_lines_per_store(read_table(spark, data_dir, "invoice_lines"))


def daily_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store and raw date string, including invalid dates."""
    return invoices.aggregate_daily_sales(read_table(spark, data_dir, "invoice_lines"))


def store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each store had sales and whether the preparation job considers it active."""
    return invoices.summarize_store_activity(
        read_table(spark, data_dir, "invoice_lines")
    )


def invalid_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid date strings dropped during preparation, with the sales excluded for each."""
    return invoices.summarize_invalid_dates(
        read_table(spark, data_dir, "invoice_lines")
    )


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's raw sales against its panel, invalid-date and inactive-store amounts."""
    return invoices.reconcile_sales(read_table(spark, data_dir, "invoice_lines"))


def restated_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals before and after deduplicating resent lines to their latest version."""
    return invoices.restate_totals(read_table(spark, data_dir, "invoice_lines"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in weeks from sale to ingestion, to determine when a week's data is complete."""
    return invoices.summarize_arrival_delays(
        read_table(spark, data_dir, "invoice_lines")
    )


def approx_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stores and store-item series have sales each week, to detect incomplete loads."""
    return invoices.estimate_coverage(read_table(spark, data_dir, "invoice_lines"))
