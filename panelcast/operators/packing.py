"""Pack a panel into one row per series, the input format of the statistical tests and model stages.

A packed row holds the arrays `series_dates` and `series_y`, one array per regressor in `series_x`, and
`series_gaps`: the 1-based positions of weeks with a missing target or regressor. At those positions `series_known`
is false and the target and regressors are mean-imputed. Duplicate dates are rejected before a series is
collected, so the date range bounds the size of a packed row regardless of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lag,
    posexplode,
    struct,
    when,
)

from panelcast.functions import arrays
from panelcast.layout import Layout
from panelcast.operators.quality import raise_series_error, is_complete, require_dates
from panelcast.operators.series import collect_sorted_by_date, spread
from panelcast.session import limit_arrow_batch_size

SERIES_COLUMNS = ("series_dates", "series_y", "series_x", "series_gaps", "series_known")
SERIES_INPUTS = ("series_y AS y", "series_x AS x", "series_gaps AS gaps")
# Fits a few blocks of series. Arrow batches grow to 64 MB by default, and each model stage's worker holds several copies.
BATCH_BYTES = 3 << 20


def pack_series(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return one packed row per series, partitioned by series key.

    A missing or duplicate date raises an error that identifies the series. Packed rows are wide, so Arrow batches
    sent to Python are limited to `BATCH_BYTES` unless the session configures another size.
    """
    limit_arrow_batch_size(panel.sparkSession, BATCH_BYTES)
    fields = {
        "_y": layout.target,
        **{f"_x{i}": name for i, name in enumerate(layout.regressors)},
    }
    complete = is_complete(layout)
    weekly = require_dates(panel, layout).select(
        *layout.keys,
        layout.date,
        *(
            when(complete, expr(f"double(`{name}`)")).alias(field)
            for field, name in fields.items()
        ),
    )
    is_duplicate = lag(layout.date).over(layout.in_time_order()) == col(layout.date)
    validated_date = when(
        is_duplicate, raise_series_error(layout, "has a repeated date")
    ).otherwise(col(layout.date))
    grouped = (
        spread(weekly, layout.keys)
        .withColumn(layout.date, validated_date)
        .groupBy(*layout.keys)
    )
    grouped = grouped.agg(
        collect_sorted_by_date(layout, *fields).alias("_weeks"),
        expr("count(_y) < count(*) AS _has_gaps"),
    )

    columns_sql = f"array({', '.join(f'_weeks.{field}' for field in fields)})"
    imputed_sql = f"if(_has_gaps, transform({columns_sql}, c -> {arrays.fill_nulls_with_mean('c')}), {columns_sql}) AS _columns"
    gaps_sql = "if(_has_gaps, array_compact(transform(_weeks._y, (v, t) -> if(v IS NULL, t + 1, NULL))), array())"
    series = struct(
        expr("_weeks.date AS series_dates"),
        expr("_columns[0] AS series_y"),
        expr(f"slice(_columns, 2, {len(layout.regressors)}) AS series_x"),
        expr(f"{gaps_sql} AS series_gaps"),
        expr("transform(_weeks._y, v -> v IS NOT NULL) AS series_known"),
    )
    return grouped.selectExpr("*", imputed_sql).select(
        *layout.keys, inline(array(series))
    )


def unpack_weeks(packed: DataFrame, layout: Layout, *exprs: str) -> DataFrame:
    """Explode to one row per week with the keys, date and SQL `exprs`, which can index arrays by 0-based position `t`."""
    exploded = packed.select("*", posexplode("series_dates").alias("t", layout.date))
    return exploded.select(*layout.keys, layout.date, *map(expr, exprs))
