"""Aggregations and audits of raw invoice lines: which rows data preparation keeps or drops, and when they arrive.

Every aggregation and ranking reduces its rows before the shuffle, so skew from a large store or a heavily
duplicated line does not overload a task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lag,
    length,
    lit,
    row_number,
    to_date,
    trunc,
    when,
)

from panelcast.functions.dates import (
    MONTH_DAY_YEAR_PATTERN,
    parse_us_date,
    truncate_to_week,
    weeks_between,
)
from panelcast.functions.frames import among_buckets_of, collect_max_date
from panelcast.functions.noise import fingerprint
from panelcast.functions.numbers import (
    DOLLAR_AMOUNT_LIMIT,
    finite_or_null,
    is_finite,
    null_to_zero,
    sum_money,
)
from panelcast.layout import STORE_LAYOUT
from panelcast.operators.weekly import panel_bounds, weekly_totals
from panelcast.sources.workspace import materialize

# Maximum versions per line that a task shuffles for ranking. Affects the cost of `restate_totals`, never its result.
RANKED_VERSIONS = 100


def parse_sale_date() -> Column:
    """Parse a line's sale date, returning null if the date string is invalid."""
    return parse_us_date(col("date"))


def count_lines_per_store(lines: DataFrame) -> DataFrame:
    """Return the row count per store as `n_lines`."""
    return lines.groupBy("store_number").agg(count("*").alias("n_lines"))


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Return the parsed `sale_date` and `total_sales` (null if no amount is finite) per store and date string."""
    total = when(count(finite_or_null("sale_dollars")) > 0, sum_money("sale_dollars"))
    daily_sales = lines.groupBy("store_number", "date").agg(total.alias("total_sales"))
    return daily_sales.select(
        "store_number", "date", parse_sale_date().alias("sale_date"), "total_sales"
    )


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Total the rows, remarks and dollars per store and `sale_month` to verify that a load lost or altered no data."""
    return lines.groupBy(
        "store_number", trunc(parse_sale_date(), "month").alias("sale_month")
    ).agg(
        count("*").alias("n_lines"),
        count("remark").alias("n_remarks"),
        count_if(col("remark").contains("\n")).alias("n_multiline"),
        null_to_zero(F.sum(length("remark"))).alias("remark_chars"),
        sum_money("sale_dollars").alias("dollars"),
    )


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Return `n_lines` and `total_sales` per store and week, from a batch or streaming DataFrame."""
    return weekly_totals(
        lines,
        STORE_LAYOUT.keys,
        parse_sale_date(),
        {"total_sales": sum_money("sale_dollars")},
    )


def summarize_store_activity(lines: DataFrame) -> DataFrame:
    """Summarize each store's trading weeks, with an `active` flag and the resulting `panel_start`."""
    weekly = weekly_totals(lines, STORE_LAYOUT.keys, parse_sale_date())
    gaps = weekly.withColumn(
        "gap", weeks_between(lag("date").over(STORE_LAYOUT.in_time_order()), "date") - 1
    )
    stores = materialize(
        gaps.groupBy("store_number").agg(
            F.min("date").alias("first_week"),
            F.max("date").alias("last_week"),
            count("*").cast("int").alias("weeks_with_rows"),
            null_to_zero(F.max("gap")).alias("longest_gap"),
        )
    )
    panel_start, latest_week = panel_bounds(stores, "first_week", "last_week")
    return stores.select(
        "*",
        weeks_between("last_week", latest_week).alias("idle_weeks"),
        (col("last_week") == latest_week).alias("active"),
        panel_start.alias("panel_start"),
    )


def summarize_invalid_dates(lines: DataFrame) -> DataFrame:
    """Return each invalid date string with the `reason` and the lines, stores and `dollars` affected."""
    raw_date = col("date")
    reason = (
        when(raw_date.isNull() | (raw_date == ""), "missing")
        .when(raw_date.rlike(MONTH_DAY_YEAR_PATTERN), "no_such_day")
        .otherwise("wrong_form")
    )
    metrics = _aggregate_line_metrics(lines.filter(parse_sale_date().isNull()), "date")
    return metrics.select(
        "date", reason.alias("reason"), "n_lines", "n_stores", "dollars"
    )


def reconcile_sales(lines: DataFrame) -> DataFrame:
    """Split each store's `raw_dollars` into amounts dropped for invalid dates, dropped as inactive, and in the panel."""
    amount = col("sale_dollars")
    week = col("week")
    stores = lines.withColumn("week", truncate_to_week(parse_sale_date())).groupBy(
        "store_number"
    )
    stores = materialize(
        stores.agg(
            count("*").alias("n_lines"),
            count_if(~is_finite(amount)).alias("missing_amounts"),
            sum_money(amount).alias("raw_dollars"),
            sum_money(when(week.isNull(), amount)).alias("bad_date_dollars"),
            sum_money(when(week.isNotNull(), amount)).alias("dated_dollars"),
            F.max(week).alias("last_week"),
        )
    )
    is_active = col("last_week") == collect_max_date(stores, "last_week")
    dated_dollars = col("dated_dollars")
    breakdown = {
        "inactive_dollars": when(is_active, 0.0).otherwise(dated_dollars),
        "panel_dollars": null_to_zero(when(is_active, dated_dollars)),
    }
    return stores.withColumns(breakdown).drop("dated_dollars", "last_week")


def restate_totals(lines: DataFrame) -> DataFrame:
    """Return totals per store and week, both for each line's current version and for all delivered versions.

    The current version is the latest loaded, with ties broken by descending amount, store and date string.
    Deduplication precedes date validation, so a resent line can move to another week or drop out of the totals.

    All versions are first counted as current and the superseded ones are then subtracted, so only those are
    shuffled again after ranking. Lines with too many versions to rank, or with a superseded amount too large
    to subtract exactly, are recomputed from their current versions instead.
    """
    amount, version_rank, current, delivered = map(
        col, ("sale_dollars", "place", "current", "delivered")
    )
    versions = lines.select(
        "line_id",
        finite_or_null(amount).alias("sale_dollars"),
        "loaded_at",
        "store_number",
        "date",
    )
    newest_first = map(desc, ("loaded_at", "sale_dollars", "store_number", "date"))
    ranked = versions.withColumn(
        "place", row_number().over(Window.partitionBy("line_id").orderBy(*newest_first))
    )
    superseded = materialize(ranked.filter(version_rank.between(2, RANKED_VERSIONS)))
    versions_at_limit = superseded.filter(
        (version_rank == RANKED_VERSIONS) | (F.abs(amount) >= DOLLAR_AMOUNT_LIMIT)
    )
    needs_recompute = among_buckets_of(versions_at_limit, "line_id")

    def with_weights(df: DataFrame, **weights: Column | int) -> DataFrame:
        return df.select(
            "store_number",
            "date",
            amount,
            *(lit(weight).alias(name) for name, weight in weights.items())
        )

    entries = (
        with_weights(
            versions, delivered=1, current=when(needs_recompute, 0).otherwise(1)
        )
        .union(
            with_weights(superseded.filter(~needs_recompute), delivered=0, current=-1)
        )
        .union(
            with_weights(
                ranked.filter(needs_recompute & (version_rank == 1)),
                delivered=0,
                current=1,
            )
        )
    )
    measures = {
        "total_sales": sum_money(amount * current),
        "n_current": null_to_zero(F.sum(current)),
        "delivered_sales": sum_money(amount * delivered),
        "superseded": null_to_zero(F.sum(delivered - current)),
    }
    totals = weekly_totals(entries, STORE_LAYOUT.keys, parse_sale_date(), measures)
    return totals.drop("n_lines").withColumnRenamed("n_current", "n_lines")


def summarize_arrival_delays(lines: DataFrame) -> DataFrame:
    """Aggregate lines, stores and `dollars` by load delay (`weeks_late`), with the cumulative `share_loaded`."""
    weeks_late = weeks_between(
        truncate_to_week(parse_sale_date()), to_date("loaded_at")
    )
    delays = _aggregate_line_metrics(
        lines.withColumn("weeks_late", weeks_late), "weeks_late"
    )
    # These windows hold one row per distinct delay, so the date range bounds their size. Null delays are partitioned separately.
    cumulative_window = Window.partitionBy(isnull("weeks_late")).orderBy("weeks_late")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shares = delays.withColumn(
        "share_loaded",
        F.sum("n_lines").over(cumulative_window) / F.sum("n_lines").over(full_window),
    )
    return shares.filter("weeks_late IS NOT NULL")


def _aggregate_line_metrics(lines: DataFrame, group_col: str) -> DataFrame:
    store_totals = lines.groupBy(group_col, "store_number").agg(
        count("*").alias("n_lines"), sum_money("sale_dollars").alias("dollars")
    )
    return store_totals.groupBy(group_col).agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_stores"),
        sum_money("dollars").alias("dollars"),
    )


def estimate_coverage(lines: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Return each week's `n_lines` and HyperLogLog estimates of its distinct stores and store-item series.

    The standard error is 1.04 / sqrt(2^precision_bits), about 1% by default. Only sketches of a few kilobytes
    are shuffled, whereas an exact count would shuffle every distinct pair.
    """

    def approx_count_distinct(*col_names: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(fingerprint(*map(col, col_names)), precision_bits)
        )

    estimates = {
        "n_stores": approx_count_distinct("store_number"),
        "n_series": approx_count_distinct("store_number", "item_number"),
    }
    return weekly_totals(lines, [], parse_sale_date(), estimates)
