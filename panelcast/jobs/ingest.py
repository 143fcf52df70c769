"""CSV ingestion into typed tables, from a single bulk sales file or from exports whose invalid lines are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelcast.operators.exports import SALES_COLUMNS, parse_sales
from panelcast.operators.invoices import compute_control_totals
from panelcast.sources.csv import read_csv
from panelcast.sources.stored_table import append_new_rows
from panelcast.sources.tables import SCHEMAS, write_table
from panelcast.sources.text_lines import read_numbered_lines
from panelcast.sources.workspace import materialize, require_disjoint_paths

LINE_KEYS = ("file_name", "line_no")


def load_sales(spark: SparkSession, file: str, table: str) -> DataFrame:
    """Load an invoice-line CSV file of any size into a typed table, overwriting any existing data.

    Returns the table's control totals (see `compute_control_totals`) for reconciliation against the source.
    """
    require_disjoint_paths(spark, inputs=[file], outputs=[table])
    return compute_control_totals(
        write_table(read_csv(spark, file, SCHEMAS["invoice_lines"]), table)
    )


def ingest_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append valid export lines to `table`, and invalid lines with their raw text and status to `quarantine`.

    Previously ingested lines are skipped, so reruns are idempotent. Returns all rows from both tables.
    """
    is_valid = col("status") == "ok"
    parsed_df = materialize(
        parse_sales(lines).withColumn("line", when(~is_valid, col("line")))
    )
    valid_df = append_new_rows(
        parsed_df.filter(is_valid).select(*LINE_KEYS, *SALES_COLUMNS), table, LINE_KEYS
    )
    invalid_df = append_new_rows(
        parsed_df.filter(~is_valid).select(*LINE_KEYS, "status", "line"),
        quarantine,
        LINE_KEYS,
    )
    valid_df = valid_df.select(*LINE_KEYS, lit("ok").alias("status"), *SALES_COLUMNS)
    return valid_df.unionByName(invalid_df.drop("line"), allowMissingColumns=True)


def ingest_folder(
    spark: SparkSession, exports: str, table: str, quarantine: str
) -> DataFrame:
    """Ingest a directory of CSV exports with `ingest_lines`, parsing each file using its own header."""
    return ingest_lines(read_numbered_lines(spark, exports), table, quarantine)
