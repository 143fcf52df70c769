"""Sessionize each store's sales into trading spells, to identify inactive and reactivated stores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    inline,
    sort_array,
)

from panelcast.functions.frames import null_safe_join, collect_max_date
from panelcast.layout import STORE_LAYOUT
from panelcast.operators.invoices import parse_sale_date
from panelcast.sources.change_log import ChangeLog
from panelcast.sources.workspace import cached, generate_run_path
from panelcast.streaming.runner import write_stream_to_change_log, read_table_stream

MAX_PAUSE_DAYS = 28
SPELLS_SCHEMA = "store_number bigint, spells array<struct<first_date: date, last_date: date, n_lines: bigint>>"


def track_spells(
    lines: DataFrame,
    root: str,
    max_pause_days: int = MAX_PAUSE_DAYS,
    every: str | None = None,
) -> DataFrame:
    """Maintain spells (runs of sale dates at most `max_pause_days` apart) in `root`/current.

    The table has one row per store, and each batch upserts only the stores it contains. New sale dates are
    merged with the existing spells, so a late line can still bridge the gap between two spells.
    """
    table = _get_spells_table(lines.sparkSession, root)

    def upsert_spells(batch_id: int, batch_df: DataFrame) -> None:
        sale_days = (
            batch_df.withColumn("day", parse_sale_date())
            .groupBy("store_number", "day")
            .agg(count("day").alias("n_lines"))
        )
        sale_days = sale_days.filter("n_lines > 0").selectExpr(
            "store_number", "day AS first_date", "day AS last_date", "n_lines"
        )
        with cached(sale_days):
            existing = null_safe_join(
                table.read(batch_id - 1), sale_days, STORE_LAYOUT.keys, "left_semi"
            )
            table.write(
                batch_id,
                _merge_periods(
                    sale_days.union(existing.select("store_number", inline("spells"))),
                    max_pause_days,
                ),
            )

    write_stream_to_change_log(lines, root, table, every, upsert_spells)
    return read_spells(lines.sparkSession, root, max_pause_days)


def read_spells(
    spark: SparkSession, root: str, max_pause_days: int = MAX_PAUSE_DAYS
) -> DataFrame:
    """Return one row per spell, marked `ongoing` if it ends within `max_pause_days` of the latest sale overall."""
    spells = (
        _get_spells_table(spark, root).read().select("store_number", inline("spells"))
    )
    return spells.withColumn(
        "ongoing",
        datediff(collect_max_date(spells, "last_date"), "last_date") <= max_pause_days,
    )


def stream_store_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice lines and return each store's trading spells."""
    return track_spells(
        read_table_stream(spark, data_dir, "invoice_lines"),
        generate_run_path(spark, "store-spells"),
    )


def _get_spells_table(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, f"{root}/current", SPELLS_SCHEMA, STORE_LAYOUT.keys)


def _merge_periods(periods: DataFrame, max_pause_days: int) -> DataFrame:
    """Merge each store's periods at most `max_pause_days` apart. The date range bounds the periods per store."""
    store_window = Window.partitionBy("store_number").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn(
        "opens", datediff("first_date", prev_max_date) > max_pause_days
    )
    spell = expr(
        "struct(min(first_date) AS first_date, max(last_date) AS last_date, sum(n_lines) AS n_lines)"
    )
    numbered = flagged.withColumn("number", count_if("opens").over(store_window))
    spells = numbered.groupBy("store_number", "number").agg(spell.alias("spell"))
    return spells.groupBy("store_number").agg(
        sort_array(collect_list("spell")).alias("spells")
    )
