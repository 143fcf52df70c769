"""STL: seasonal-trend decomposition using LOESS (Cleveland, Cleveland, McRae and Terpenning, 1990)."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from panelcast.functions.blocks import apply_block_kernel, expand_struct
from panelcast.layout import Layout
from panelcast.operators.packing import pack_series, unpack_weeks


def stl(
    panel: DataFrame, layout: Layout, seasonal_window: int = 11, passes: int = 2
) -> DataFrame:
    """Decompose each series into additive `trend`, `seasonal` and `remainder` components.

    Unlike classical decomposition, STL covers both ends of a series and lets the seasonal component vary over
    about `seasonal_window` periods. Series with two periods or fewer have a seasonal component of zero.
    """
    if seasonal_window < 3 or seasonal_window % 2 == 0:
        raise ValueError(
            f"seasonal_window must be odd and at least 3, not {seasonal_window}"
        )
    components = apply_block_kernel(
        _decompose,
        ["series_y AS y"],
        "trends array<double>, seasonals array<double>",
        period=layout.period,
        seasonal_window=seasonal_window,
        passes=passes,
    )
    return unpack_weeks(
        expand_struct(pack_series(panel, layout.with_regressors()), components),
        layout,
        f"series_y[t] AS `{layout.target}`",
        "trends[t] AS trend",
        "seasonals[t] AS seasonal",
        "series_y[t] - trends[t] - seasonals[t] AS remainder",
    )


def _decompose(block, period, seasonal_window, passes):
    trend_window = math.ceil(1.5 * period / (1 - 1.5 / seasonal_window)) | 1
    trends = np.zeros_like(block.y)
    seasonals = np.zeros_like(block.y)
    for n in np.unique(block.n):
        mask = block.n == n
        level = block.y[mask, :1]
        values = block.y[mask, :n] - level
        trend = 0.0
        seasonal = 0.0
        for _ in range(passes):
            if n > 2 * period:
                seasonal = _estimate_seasonal_component(
                    values - trend, period, seasonal_window
                )
            trend = _loess(values - seasonal, trend_window, linear=True)
        trends[mask, :n], seasonals[mask, :n] = trend + level, seasonal
    return {"trends": (trends, block.n), "seasonals": (seasonals, block.n)}


def _estimate_seasonal_component(detrended, period, window):
    """Smooth each cycle-subseries, extrapolating one period at each end, and subtract the low-pass filtered trend."""
    n_cycles, n_extra = divmod(detrended.shape[1], period)
    smoothed = np.empty((len(detrended), detrended.shape[1] + 2 * period))
    for seasons, count in (
        (np.arange(n_extra), n_cycles + 1),
        (np.arange(n_extra, period), n_cycles),
    ):
        indices = seasons[:, None] + period * np.arange(count + 2)
        smoothed[:, indices] = _loess(
            detrended[:, indices[:, :count]], window, linear=False, beyond=1
        )
    low_pass = smoothed
    for width in (period, period, 3):
        low_pass = sliding_window_view(low_pass, width, axis=1).mean(axis=2)
    return smoothed[:, period:-period] - _loess(low_pass, period | 1, linear=True)


def _loess(values, window, linear, beyond=0):
    """Fit a local constant or linear regression to the `window` nearest neighbours of each point, with tricube weights."""
    n = values.shape[-1]
    positions = np.arange(-beyond, n + beyond)[:, None]
    span = min(window, n)
    neighbour_indices = np.clip(positions - window // 2, 0, n - span) + np.arange(span)
    offsets = neighbour_indices - positions
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (window - span) // 2
    weights = (1 - (np.abs(offsets) / bandwidth) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    if linear and n > 1:
        mean_offset = np.vecdot(weights, offsets)[:, None]
        variance = np.vecdot(weights, (offsets - mean_offset) ** 2)[:, None]
        weights *= 1 - mean_offset * (offsets - mean_offset) / np.where(
            variance > 0, variance, np.inf
        )
    return np.vecdot(values[..., neighbour_indices], weights)
