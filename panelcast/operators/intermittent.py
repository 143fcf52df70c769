"""Intermittent demand forecasts for series that are too sparse for ARIMA (Croston, 1972)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    when,
)

from panelcast.functions.dates import add_weeks, weeks_between
from panelcast.functions.frames import null_safe_join, collect_max_date
from panelcast.layout import FORECAST_COLUMN, STORE_LAYOUT
from panelcast.operators.invoices import parse_sale_date
from panelcast.operators.weekly import weekly_totals
from panelcast.sources.workspace import materialize

STORE_ITEM_KEYS = ("store_number", "item_number")
# Each store's items are hashed into this many buckets to split a skewed store across tasks.
NUM_ITEM_BUCKETS = 32


def forecast_croston(lines: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Forecast weekly units with Croston's method for every item with past demand at an active store.

    A demand is a week with positive units. The forecast is the ratio of the exponentially smoothed demand size to the
    exponentially smoothed interval (weeks since the previous demand, or since the store opened). Rows are never
    generated for weeks without demand.
    """
    weekly = materialize(
        weekly_totals(
            lines, STORE_ITEM_KEYS, parse_sale_date(), {"units": F.sum("units_sold")}
        )
    )
    stores = materialize(
        weekly.groupBy(*STORE_LAYOUT.keys).agg(
            F.min("date").alias("opened"), F.max("date").alias("last")
        )
    )
    active_stores = stores.filter(col("last") == collect_max_date(stores, "last"))
    demands, series_window = _join_by_series(weekly.filter("units > 0"), active_stores)

    previous_date = lag("date").over(series_window)
    row_number = F.row_number().over(series_window)
    n_following = (
        count("*").over(
            series_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        - row_number
    )
    weighted = demands.withColumns(
        {
            "interval": weeks_between(
                coalesce(previous_date, add_weeks("opened", -1)), "date"
            ),
            "weight": when(row_number == 1, 1.0).otherwise(smoothing)
            * F.pow(lit(1 - smoothing), n_following),
            "n_demands": row_number,
            "is_last": n_following == 0,
        }
    )

    def cumulative_weighted_sum(col_name: str) -> Column:
        cumulative_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(col("weight") * col(col_name)).over(cumulative_window)

    # The rows are already sorted, so cumulative sums give the totals without a hash table of all series in the task.
    smoothed = weighted.withColumns(
        {
            "demand_size": cumulative_weighted_sum("units"),
            "demand_interval": cumulative_weighted_sum("interval"),
        }
    )
    return smoothed.filter("is_last").select(
        *STORE_ITEM_KEYS,
        "n_demands",
        col("date").alias("last_demand"),
        "demand_size",
        "demand_interval",
        (col("demand_size") / col("demand_interval")).alias(FORECAST_COLUMN),
    )


def _join_by_series(
    demands: DataFrame, stores: DataFrame
) -> tuple[DataFrame, WindowSpec]:
    """Return demands joined to their stores, and a date-ordered window per series that needs no further shuffle.

    Uses a salted shuffle hash join: each task hashes only its partition of the stores and streams the demands.
    """
    item_bucket = pmod(F.hash("item_number"), lit(NUM_ITEM_BUCKETS))
    salted_stores = stores.withColumn(
        "for_group", explode(sequence(lit(0), lit(NUM_ITEM_BUCKETS - 1)))
    )
    joined = null_safe_join(
        demands, salted_stores.hint("shuffle_hash"), STORE_LAYOUT.keys
    ).filter(item_bucket == col("for_group"))
    # The window must include the join's partitioning expressions. Spark rewrites a null-safe key as the first two.
    partition_exprs = {
        "store_or_zero": coalesce("store_number", lit(0)),
        "no_store": isnull("store_number"),
        "item_group": item_bucket,
    }
    return joined.withColumns(partition_exprs), Window.partitionBy(
        *partition_exprs, *STORE_ITEM_KEYS
    ).orderBy("date")
