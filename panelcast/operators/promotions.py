"""Convert promotion periods into a weekly regressor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from panelcast.functions.dates import add_weeks, weeks_between
from panelcast.functions.frames import null_safe_join
from panelcast.functions.numbers import is_finite, null_to_zero
from panelcast.layout import DEFAULT_HORIZON, Layout
from panelcast.operators.series import generate_future_weeks
from panelcast.sources.workspace import materialize


def with_discounts(
    panel: DataFrame,
    promotions: DataFrame,
    layout: Layout,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Extend a panel over the forecast horizon and add aggregates of the promotions active on each date.

    `discount_pct` is their maximum discount, or 0, and `n_promotions` is their count. `step` is 0 for existing
    rows and numbers the future rows, whose values are null.

    Joining on the series keys alone would produce a cross product of each series' weeks and promotions. Instead,
    each promotion is exploded into the dates it covers, clipped to the series' extended date range, and
    aggregated before an equi-join.
    """
    date_ranges = materialize(
        panel.groupBy(*layout.keys, dayofweek(layout.date)).agg(
            F.min(layout.date).alias("_first"), F.max(layout.date).alias(layout.date)
        )
    )
    future_weeks = generate_future_weeks(date_ranges, layout, horizon)
    extended_panel = panel.withColumn("step", lit(0)).unionByName(
        future_weeks, allowMissingColumns=True
    )
    valid_promotions = promotions.filter(
        (col("start_date") <= col("end_date")) & is_finite("discount_pct")
    )
    first_week = -weeks_between(greatest("start_date", "_first"), "_first")
    last_week = weeks_between(
        "_first", least("end_date", add_weeks(layout.date, horizon))
    )
    overlapping = null_safe_join(valid_promotions, date_ranges, layout.keys).filter(
        first_week <= last_week
    )
    discounts = (
        overlapping.withColumn("_week", explode(sequence(first_week, last_week)))
        .groupBy(*layout.keys, add_weeks("_first", col("_week")).alias(layout.date))
        .agg(
            F.max("discount_pct").alias("discount_pct"),
            count("*").cast("int").alias("n_promotions"),
        )
    )
    joined = null_safe_join(
        extended_panel, discounts, [*layout.keys, layout.date], "left"
    )
    return joined.withColumns(
        {name: null_to_zero(name) for name in ("discount_pct", "n_promotions")}
    )
