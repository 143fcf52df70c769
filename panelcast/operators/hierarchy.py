"""Hierarchical forecasts at store, county and total level, reconciled so that the levels add up."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    grouping_id,
    lit,
    try_divide,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.dates import calendar_parts
from panelcast.functions.frames import collect_distinct_dates, null_safe_join
from panelcast.functions.numbers import null_to_zero, sum_money
from panelcast.layout import (
    CALENDAR_COLUMNS,
    FORECAST_COLUMN,
    DEFAULT_HORIZON,
    STORE_LAYOUT,
    Layout,
)
from panelcast.operators import arima
from panelcast.operators.series import spread
from panelcast.sources.workspace import materialize

NODE_LAYOUT = Layout(
    keys=("tier", "county", "store_number"),
    target=STORE_LAYOUT.target,
    regressors=CALENDAR_COLUMNS,
)


def build_node_series(panel: DataFrame, store_directory: DataFrame) -> DataFrame:
    """Aggregate sales per node and panel date for each `tier` ('store', 'county', 'total'), zero-filling missing rows."""
    # Repartition first: the store list is so small that Spark would otherwise generate all zero rows in a single task.
    store_dates = (
        spread(panel, STORE_LAYOUT.keys)
        .groupBy("store_number")
        .agg(collect_set("date").alias("dates"))
    )
    missing_date = explode(array_except(collect_distinct_dates(panel), "dates"))
    zero_rows = store_dates.select(
        "store_number", missing_date.alias("date"), lit(0.0).alias(NODE_LAYOUT.target)
    )
    dense_panel = zero_rows.union(panel.select(*zero_rows.columns))
    with_county = dense_panel.join(
        store_directory.select("store_number", "county"), "store_number", "left"
    )
    tier = element_at(lit(["store", "county", "total"]), bit_count(grouping_id()) + 1)
    group_cols = ["date", "county", "store_number"]
    grouped = with_county.groupingSets(
        [group_cols[:depth] for depth in (1, 2, 3)], *group_cols
    )
    return grouped.agg(
        tier.alias("tier"), sum_money(NODE_LAYOUT.target).alias(NODE_LAYOUT.target)
    ).withColumns(calendar_parts("date"))


def compute_base_forecasts(
    nodes: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return each node's independent ARIMA `base_forecast`, with its mean squared weekly change as `variance`."""
    sum_squared_diffs = arrays.total(arrays.differences("series_y"), "item * item")
    variance = expr(f"{sum_squared_diffs} / greatest(size(series_y) - 1, 1)")
    fitted = arima.fit_models(nodes, NODE_LAYOUT).withColumn("variance", variance)
    forecasts = arima.predict(fitted, NODE_LAYOUT, horizon)
    return forecasts.select(
        *NODE_LAYOUT.keys,
        "date",
        col(FORECAST_COLUMN).alias("base_forecast"),
        "variance",
    )


def reconcile_forecasts(base_forecasts: DataFrame) -> DataFrame:
    """Add reconciled forecasts that add up per date, by weighted least squares with weights 1 / `variance`.

    The hierarchy is a tree, so no matrix is needed. A bottom-up pass combines each node's forecast with the sum of its
    children's. A top-down pass distributes the difference between a node's final value and that sum among the
    children in proportion to their variance.
    """
    base_forecasts = materialize(base_forecasts)
    stores, counties, total = (
        base_forecasts.filter(col("tier") == tier)
        for tier in ("store", "county", "total")
    )
    stores = stores.withColumns(
        {"blend": col("base_forecast"), "slack": col("variance")}
    )
    counties = materialize(_combine_bottom_up(counties, stores, ["county", "date"]))
    total = _combine_bottom_up(total, counties, ["date"]).withColumn(
        FORECAST_COLUMN, col("blend")
    )
    counties = materialize(_distribute_top_down(counties, total, ["date"]))
    stores = _distribute_top_down(stores, counties, ["county", "date"])
    columns = [*NODE_LAYOUT.keys, "date", "base_forecast", FORECAST_COLUMN]
    return (
        stores.select(columns)
        .union(counties.select(columns))
        .union(total.select(columns))
    )


def _combine_bottom_up(
    parents: DataFrame, children: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the inverse-variance weighted estimate from each node's subtree (`blend`) and its variance (`slack`)."""
    child_sums = children.groupBy(*keys).agg(
        F.sum("blend").alias("sum"), F.sum("slack").alias("sum_slack")
    )
    parent_weight = _divide_or_zero("sum_slack", col("sum_slack") + col("variance"))
    combined_forecast = when(col("variance") == 0, col("base_forecast")).otherwise(
        col("sum") + parent_weight * (col("base_forecast") - col("sum"))
    )
    return null_safe_join(parents, child_sums, keys).withColumns(
        {"blend": combined_forecast, "slack": parent_weight * col("variance")}
    )


def _distribute_top_down(
    children: DataFrame, parents: DataFrame, keys: list[str]
) -> DataFrame:
    adjustment_rates = parents.select(
        *keys,
        _divide_or_zero(col(FORECAST_COLUMN) - col("sum"), "sum_slack").alias("rate"),
    )
    return (
        null_safe_join(children, adjustment_rates, keys)
        .withColumn(FORECAST_COLUMN, expr("blend + slack * rate"))
        .drop("rate")
    )


def _divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return null_to_zero(try_divide(numerator, denominator))
