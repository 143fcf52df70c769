"""Classical seasonal decomposition and seasonal strength using moving averages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from panelcast.functions import arrays
from panelcast.functions.frames import with_column_evaluated_once
from panelcast.layout import Layout
from panelcast.operators.packing import pack_series, unpack_weeks

# Apply seasonal differencing above this strength (Wang, Smith and Hyndman, 2006).
SEASONAL_STRENGTH_THRESHOLD = 0.64


def _with_detrended(packed_df: DataFrame, values_col: str, period: int) -> DataFrame:
    """Add `detrended`: the values minus their centred moving average, excluding half a period at each end."""
    trimmed = f"slice({values_col}, {period // 2 + 1}, greatest(size({values_col}) - {period // 2 * 2}, 0))"
    detrended = f"zip_with({trimmed}, {arrays.centred_moving_average(values_col, period)}, (value, trend) -> value - trend)"
    return with_column_evaluated_once(packed_df, "detrended", expr(detrended))


def decompose(panel: DataFrame, layout: Layout) -> DataFrame:
    """Decompose series with at least two seasonal periods into `trend`, zero-sum `seasonal` and `remainder` components.

    Trend and remainder are null for the first and last half period.
    """
    period = layout.period
    half_period = layout.period // 2
    packed_df = pack_series(panel, layout.with_regressors()).filter(
        f"size(series_y) >= {2 * period}"
    )
    seasonal_indices = arrays.let(
        "means", arrays.seasonal_means("detrended", period), arrays.demean("means")
    )
    packed_df = with_column_evaluated_once(
        _with_detrended(packed_df, "series_y", period),
        "pattern",
        expr(seasonal_indices),
    )
    detrended = f"get(detrended, t - {half_period})"
    seasonal = f"pattern[pmod(t - {half_period}, {period})]"
    return unpack_weeks(
        packed_df,
        layout,
        f"t % {period} + 1 AS season",
        f"series_y[t] - {detrended} AS trend",
        f"{seasonal} AS seasonal",
        f"{detrended} - {seasonal} AS remainder",
    )


def with_seasonal_strength(
    packed_df: DataFrame, values_col: str, period: int, flat_within: float
) -> DataFrame:
    """Add the seasonal `strength` of an array column and the resulting seasonal differencing order `sd`.

    Strength is the fraction of detrended variance explained by the seasonal means. It is null if the detrended
    range is at most `flat_within`, or with three periods of data or fewer, where the means would mostly fit noise.
    """
    explained_ss = arrays.total(
        "sequence(0, size(z) - 1)", f"means[item % {period}] * z[item]"
    )
    ratio = arrays.let(
        "means",
        arrays.seasonal_means("z", period),
        f"{explained_ss} / {arrays.total('z', 'item * item')}",
    )
    strength = (
        f"least(greatest({arrays.let('z', arrays.demean('detrended'), ratio)}, 0d), 1d)"
    )
    is_valid = f"size(series_y) - size(series_gaps) > {3 * period} AND {arrays.value_range('detrended')} > {flat_within}d"
    detrended_df = _with_detrended(packed_df, values_col, period)
    scored_df = with_column_evaluated_once(
        detrended_df, "strength", expr(f"if({is_valid}, {strength}, NULL)")
    )
    return scored_df.select(
        *packed_df.columns,
        "strength",
        expr(f"if(strength > {SEASONAL_STRENGTH_THRESHOLD}d, 1, 0) AS sd"),
    )


def measure_seasonality(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return the length `n_obs`, seasonal `strength` and seasonal differencing order `sd` of each series."""
    scored_df = with_seasonal_strength(
        pack_series(panel, layout.with_regressors()),
        "series_y",
        layout.period,
        flat_within=1e-6,
    )
    return scored_df.select(
        *layout.keys, size("series_y").alias("n_obs"), "strength", "sd"
    )
