"""Weekly store totals, updated incrementally as invoice lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.frames import build_date_filter, null_safe_join
from panelcast.functions.numbers import sum_money
from panelcast.operators.invoices import weekly_sales
from panelcast.sources.change_log import ChangeLog
from panelcast.sources.workspace import cached, generate_run_path
from panelcast.streaming.runner import write_stream_to_change_log, read_table_stream

TOTALS_SCHEMA = "store_number bigint, date date, total_sales double, n_lines bigint"


def totals_table(spark: SparkSession, root: str) -> ChangeLog:
    """Return the output table of `maintain_weekly_totals` under `root`."""
    return ChangeLog(spark, f"{root}/current", TOTALS_SCHEMA, ["date", "store_number"])


def upsert_totals(table: ChangeLog, batch_id: int, new_sales: DataFrame) -> None:
    """Add `new_sales` to the existing totals and upsert them as batch `batch_id`. Only affected weeks are read."""
    if batch_id == 0:
        table.write(batch_id, new_sales)
        return
    with cached(new_sales):
        existing = null_safe_join(
            table.read(batch_id - 1, build_date_filter(new_sales)),
            new_sales,
            table.keys,
            "left_semi",
        )
        agg_exprs = sum_money("total_sales").alias("total_sales"), F.sum(
            "n_lines"
        ).alias("n_lines")
        table.write(
            batch_id,
            existing.unionByName(new_sales).groupBy(*table.keys).agg(*agg_exprs),
        )


def maintain_weekly_totals(
    lines: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Keep each store-week's sales and line count up to date in `root`/current.

    Late lines are always accepted. The table holds the running totals, so the streaming query is stateless.
    """
    table = totals_table(lines.sparkSession, root)
    return write_stream_to_change_log(
        lines,
        root,
        table,
        every,
        lambda batch_id, batch_df: upsert_totals(
            table, batch_id, weekly_sales(batch_df)
        ),
    )


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice lines and return the weekly store totals."""
    lines = read_table_stream(spark, data_dir, "invoice_lines")
    return maintain_weekly_totals(lines, generate_run_path(spark, "weekly-totals"))
