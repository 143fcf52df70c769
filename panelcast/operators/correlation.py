"""Autocorrelation diagnostics for series and their regression residuals."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions import arrays
from panelcast.functions.frames import with_column_evaluated_once
from panelcast.layout import Layout
from panelcast.operators.packing import pack_series
from panelcast.operators.regression import drop_exact_fits


def _compute_acf(
    packed: DataFrame, layout: Layout, deviations: str, max_lag: str
) -> DataFrame:
    """Return the length `n` and the `acf` per `lag` of an array of deviations, which must not all be 0.

    The lagged products are computed and summed in compiled code, within each series' partition.
    """
    series = with_column_evaluated_once(packed, "e", expr(deviations))
    series = series.selectExpr(
        "*", "size(e) AS n", f"{arrays.total('e', 'item * item')} AS ss"
    )
    pairs = series.selectExpr("*", f"explode(sequence(1, {max_lag})) AS lag")
    pairs = pairs.selectExpr("*", "posexplode(e) AS (t, value)").filter("t >= lag")
    return pairs.groupBy(*layout.keys, "n", "lag").agg(
        expr("sum(value * e[t - lag]) / first(ss) AS acf")
    )


def compute_correlogram(
    panel: DataFrame, layout: Layout, max_lag: int | None = None
) -> DataFrame:
    """Return `acf` and `pacf` per `lag` for each non-constant series, up to `max_lag` (default: one seasonal cycle)."""
    packed = pack_series(panel, layout.with_regressors()).filter(
        f"{arrays.value_range('series_y')} > 0"
    )
    return (
        _compute_acf(
            packed,
            layout,
            arrays.demean("series_y"),
            f"least({max_lag or layout.period}, n - 1)",
        )
        .groupBy(*layout.keys)
        .agg(expr("sort_array(collect_list(struct(lag, acf))).acf AS acf"))
        .selectExpr(
            "*",
            f"posexplode({arrays.partial_autocorrelations('acf')}) AS (place, pacf)",
        )
        .select(
            *layout.keys, expr("place + 1 AS lag"), expr("acf[place] AS acf"), "pacf"
        )
    )


def run_ljung_box_test(
    panel: DataFrame, layout: Layout, level: float = 0.95, min_rows: int = 20
) -> DataFrame:
    """Test whether each series' regression residuals are `autocorrelated` (Ljung and Box, 1978).

    `q_stat` covers `lags` lags: one fifth of the series length, capped at two seasonal cycles. Series that are
    shorter than `min_rows` or that the regression fits exactly are excluded.
    """
    max_lag = 2 * layout.period
    packed = drop_exact_fits(
        pack_series(panel, layout).filter(f"size(series_y) >= {min_rows}"), layout
    )
    critical_values = ", ".join(
        f"{chi_squared_quantile(level, dof)}d" for dof in range(1, max_lag + 1)
    )
    return (
        _compute_acf(packed, layout, "residuals", f"least({max_lag}, int(n / 5))")
        .groupBy(*layout.keys)
        .agg(
            expr("max(lag) AS lags"),
            expr("sum(acf * acf * n * (n + 2) / (n - lag)) AS q_stat"),
        )
        .withColumn(
            "autocorrelated",
            expr(f"q_stat > element_at(array({critical_values}), lags)"),
        )
    )


def chi_squared_quantile(level: float, dof: int) -> float:
    """Return an upper chi-squared quantile, using Newton's method on the closed-form survival function."""

    def gamma_density(shape: float, x: float) -> float:
        return math.exp((shape - 1) * math.log(x) - x - math.lgamma(shape))

    half_quantile, step = dof / 2, math.inf
    while abs(step) > 1e-11 * half_quantile:
        tail_prob = sum(
            gamma_density(k / 2, half_quantile) for k in range(dof, 1, -2)
        ) + dof % 2 * math.erfc(half_quantile**0.5)
        step = max(
            (tail_prob - (1 - level)) / gamma_density(dof / 2, half_quantile),
            -half_quantile / 2,
        )
        half_quantile += step
    return 2 * half_quantile
