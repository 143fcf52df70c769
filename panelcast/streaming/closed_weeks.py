"""Final weekly store totals: each is emitted once, when its week closes, and never revised.

Weeks close based on the latest load time seen but are assigned by sale date, and a duplicate line may arrive
arbitrarily late. A watermark can express neither, so line fingerprints are kept in a Parquet ledger
instead of the state store. Each batch writes only to its own partition directories, so replaying a batch
is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    min_by,
    struct,
    to_date,
    unix_date,
    when,
)

from panelcast.functions.dates import add_weeks, truncate_to_week
from panelcast.functions.frames import collect_max_date
from panelcast.functions.noise import fingerprint
from panelcast.functions.numbers import sum_money
from panelcast.operators.invoices import parse_sale_date
from panelcast.sources.tables import read_parquet_or_empty, write_table
from panelcast.sources.workspace import generate_run_path
from panelcast.streaming.runner import run_foreach_batch, read_table_stream
from panelcast.streaming.weekly_totals import TOTALS_SCHEMA

# Deduplication keys. With line_id included, the hash only has to distinguish versions of the same line.
LINE_KEYS = ["line_id", "fingerprint"]
SALE_COLUMNS = ["store_number", "week", "sale_dollars"]
# Broadcast up to this many late-line fingerprints to filter the ledger during its scan and avoid shuffling it.
MAX_BROADCAST_FINGERPRINTS = 1_000_000
MIN_WEEK_SQL = "DATE '0000-01-01'"


def close_weeks(
    lines: DataFrame, root: str, open_weeks: int = 2, every: str | None = None
) -> DataFrame:
    """Append each store-week's totals to `root`/closed once `open_weeks` have passed since it began.

    Rows that differ only in load time are deduplicated. A line first seen after its week has closed is
    excluded from the totals and written to `root`/late instead. Returns the weeks closed so far.
    """
    spark = lines.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_clock = (
            spark.read.schema("week date").parquet(f"{root}/clock/batch={batch_id - 1}")
            if batch_id
            else None
        )
        prev_cutoff = (
            expr(MIN_WEEK_SQL)
            if prev_clock is None
            else collect_max_date(prev_clock, "week")
        )
        new_entries = write_table(
            _build_ledger_rows(batch_df, prev_cutoff, open_weeks),
            f"{root}/ledger/batch={batch_id}",
        )
        clock = new_entries.agg(greatest(F.max("closes"), prev_cutoff).alias("week"))
        cutoff = collect_max_date(
            write_table(clock, f"{root}/clock/batch={batch_id}"), "week"
        )

        ledger = spark.read.schema(new_entries.schema).parquet(f"{root}/ledger")
        newly_closed = ledger.filter(
            col("late").isNull() & (col("week") > prev_cutoff) & (col("week") <= cutoff)
        )
        totals = (
            newly_closed.select(*LINE_KEYS, *SALE_COLUMNS)
            .distinct()
            .groupBy("store_number", col("week").alias("date"))
        )
        totals = totals.agg(
            sum_money("sale_dollars").alias("total_sales"), count("*").alias("n_lines")
        )
        write_table(totals, f"{root}/closed/batch={batch_id}")
        write_table(
            _deduplicate_late_lines(new_entries, ledger, batch_id),
            f"{root}/late/batch={batch_id}",
        )

    run_foreach_batch(lines, root, "append", process_batch, every)
    return read_parquet_or_empty(spark, f"{root}/closed", TOTALS_SCHEMA)


def _build_ledger_rows(
    batch_df: DataFrame, prev_cutoff: Column, open_weeks: int
) -> DataFrame:
    """Build ledger entries: `closes` is the latest week a row's load time closes; `late` holds the full row if late."""
    content_cols = [col(name) for name in batch_df.columns if name != "loaded_at"]
    rows = batch_df.withColumns(
        {
            "week": truncate_to_week(parse_sale_date()),
            "fingerprint": fingerprint(*content_cols),
            "closes": add_weeks(truncate_to_week(to_date("loaded_at")), -open_weeks),
        }
    )
    late_record = when(
        col("week") <= greatest("closes", prev_cutoff), struct(*batch_df.columns)
    )
    return rows.select(*LINE_KEYS, *SALE_COLUMNS, "closes", late_record.alias("late"))


def _deduplicate_late_lines(
    new_entries: DataFrame, ledger: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's deduplicated late lines, excluding those already counted or recorded as late."""
    late_entries = new_entries.filter("late IS NOT NULL")
    # Safe to collect: there is one row per week. Filtering on these weeks lets the scan skip all other ledger files.
    counts_by_week = dict(late_entries.groupBy(unix_date("week")).count().collect())
    weeks_sql = (
        ", ".join(f"date_from_unix_date({days})" for days in counts_by_week) or "NULL"
    )
    seen = ledger.filter(
        f"week IN ({weeks_sql}) AND (late IS NULL OR batch < {batch_id})"
    )
    if sum(counts_by_week.values()) <= MAX_BROADCAST_FINGERPRINTS:
        seen = seen.join(
            broadcast(late_entries.select("fingerprint")), "fingerprint", "left_semi"
        )
    first_arrivals = late_entries.groupBy(*LINE_KEYS).agg(
        min_by("late", "late.loaded_at").alias("late")
    )
    return first_arrivals.join(
        seen.select(*LINE_KEYS).distinct(), LINE_KEYS, "left_anti"
    ).select("late.*")


def stream_closed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice lines and return the totals of the closed weeks."""
    return close_weeks(
        read_table_stream(spark, data_dir, "invoice_lines"),
        generate_run_path(spark, "closed-weeks"),
    )
