"""Validation, scoring and forecasting for models with manually specified coefficients."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    least,
    lit,
    posexplode,
    size,
    transform,
)

from panelcast.functions.blocks import apply_block_kernel, expand_struct
from panelcast.functions.frames import null_safe_join
from panelcast.functions.numbers import CONSTANT_TOLERANCE, finite_or_null, null_to_zero
from panelcast.kernels import polynomials
from panelcast.kernels.design import regressors
from panelcast.kernels.toeplitz import ToeplitzCovariance, autocovariance
from panelcast.layout import FORECAST_COLUMN, DEFAULT_HORIZON, Layout
from panelcast.operators.arima.pinned import FACTORS
from panelcast.operators.arima.prediction import with_point_forecast
from panelcast.operators.arima.search import MIN_ROOT
from panelcast.operators.packing import pack_series
from panelcast.operators.series import spread

SETTING_ID_COLUMN = "setting_id"
# The stationary likelihood is not meaningful when an AR root is closer to the unit circle than this.
MIN_STATIONARY_ROOT = 1.001
_INPUT_COLUMNS = (
    "series_y AS y",
    "series_x AS x",
    "d",
    "sd",
    *FACTORS,
    "intercept",
    "beta",
)


def check_roots(settings: DataFrame, period: int) -> DataFrame:
    """Return each setting's minimum AR and MA root moduli (null if no roots); `accepted` means they meet `MIN_ROOT`."""
    roots = apply_block_kernel(
        _smallest_roots,
        FACTORS,
        "ar double, ma double",
        named_by=[SETTING_ID_COLUMN],
        period=period,
    )
    return (
        settings.withColumns(_clean_coefficient_arrays())
        .withColumn("roots", roots)
        .select(
            SETTING_ID_COLUMN,
            finite_or_null("roots.ar").alias("ar_root"),
            finite_or_null("roots.ma").alias("ma_root"),
            (least("roots.ar", "roots.ma") >= MIN_ROOT).alias("accepted"),
        )
    )


def score_settings(settings: DataFrame, panel: DataFrame, layout: Layout) -> DataFrame:
    """Return `n_obs`, the maximum likelihood `sigma2`, the exact `loglik` and the `aicc` of each setting on its series.

    Settings that are non-stationary, have too few observations or fit the series exactly are excluded.
    """
    n_obs = size("series_dates") - col("d") - layout.period * col("sd")
    n_params = sum(map(size, FACTORS), lit(1))
    joined = (
        _join_packed_series(settings, panel, layout)
        .withColumns({"n_obs": n_obs, "k": n_params})
        .filter("n_obs > k + 1")
    )
    score_schema = "usable boolean, sigma2 double, log_determinant double"
    score = apply_block_kernel(
        _likelihood_terms,
        _INPUT_COLUMNS,
        score_schema,
        named_by=[SETTING_ID_COLUMN],
        period=layout.period,
    )
    scored = joined.withColumn("score", score)
    deviance = "(n_obs * (ln(2 * pi() * score.sigma2) + 1) + score.log_determinant)"
    return scored.filter("score.usable").selectExpr(
        SETTING_ID_COLUMN,
        "n_obs",
        "score.sigma2",
        f"-{deviance} / 2 AS loglik",
        f"{deviance} + 2 * k + 2 * k * (k + 1) / (n_obs - k - 1) AS aicc",
    )


def forecast_with_settings(
    settings: DataFrame, panel: DataFrame, layout: Layout
) -> DataFrame:
    """Forecast each setting's series recursively over that setting's horizon.

    Innovations are treated as 0 until all AR lags are available, so unstable settings can also be forecast.
    A series must be longer than the maximum AR lag, including differencing, to produce a forecast.
    """
    valid_settings = settings.withColumn(
        "horizon", coalesce("horizon", lit(DEFAULT_HORIZON))
    ).filter("horizon >= 1")
    max_ar_lag = size("ar") + col("d") + layout.period * (size("sar") + col("sd"))
    joined = (
        _join_packed_series(valid_settings, panel, layout)
        .withColumn("memory", max_ar_lag)
        .filter("size(series_dates) > memory")
    )
    inputs = [*_INPUT_COLUMNS, "memory", "horizon"]
    projection = apply_block_kernel(
        _recursion,
        inputs,
        "errors array<double>",
        named_by=[SETTING_ID_COLUMN],
        period=layout.period,
    )
    steps = (
        expand_struct(joined, projection)
        .select("*", posexplode("errors").alias("_position", "error"))
        .withColumns(
            {"step": col("_position") + 1, "last_date": element_at("series_dates", -1)}
        )
    )
    return with_point_forecast(steps, layout).select(
        SETTING_ID_COLUMN, "step", layout.date, FORECAST_COLUMN
    )


def _clean_coefficient_arrays() -> dict[str, Column]:
    """Replace null arrays with empty ones, and null or non-finite coefficients with 0 to preserve lag positions."""
    empty_array = array().cast("array<double>")
    return {
        name: transform(
            coalesce(name, empty_array),
            lambda value: null_to_zero(finite_or_null(value)),
        )
        for name in FACTORS
    }


def _join_packed_series(
    settings: DataFrame, panel: DataFrame, layout: Layout
) -> DataFrame:
    """Join settings to their packed series and repartition by setting, since settings may be skewed to one series."""
    beta = array(
        *(null_to_zero(finite_or_null(col("beta")[name])) for name in layout.regressors)
    )
    cleaned = settings.filter("d BETWEEN 0 AND 2 AND sd BETWEEN 0 AND 1").withColumns(
        {
            **_clean_coefficient_arrays(),
            "intercept": null_to_zero(finite_or_null("intercept")),
            "beta": beta,
        }
    )
    return spread(
        null_safe_join(cleaned, pack_series(panel, layout), layout.keys),
        [SETTING_ID_COLUMN],
    )


def _compute_regression_errors(block):
    return polynomials.zero_tail(
        block.y - block.intercept[:, None] - np.vecmat(block.beta, regressors(block)),
        block.n,
    )


def _smallest_roots(block, period):
    return {
        "ar": polynomials.min_root_modulus(-block.ar, -block.sar, period),
        "ma": polynomials.min_root_modulus(block.ma, block.sma, period),
    }


def _likelihood_terms(block, period):
    differenced, length = polynomials.difference(
        _compute_regression_errors(block), block.n, block.d, block.sd, period
    )
    is_stationary = (
        polynomials.min_root_modulus(-block.ar, -block.sar, period)
        >= MIN_STATIONARY_ROOT
    )
    block.ar, block.sar = (
        block.ar * is_stationary[:, None],
        block.sar * is_stationary[:, None],
    )
    covariance = ToeplitzCovariance(
        autocovariance(block, period, differenced.shape[1]), length
    )
    return {
        "usable": is_stationary
        & (np.abs(differenced).max(axis=1) > CONSTANT_TOLERANCE),
        "sigma2": np.vecdot(differenced, covariance.solve(differenced[:, None])[:, 0])
        / length,
        "log_determinant": covariance.log_determinant,
    }


def _recursion(block, period):
    errors = _compute_regression_errors(block)
    stationary_part = polynomials.seasonal_product(-block.ar, -block.sar, period)
    ar = polynomials.with_unit_roots(stationary_part, block.d, block.sd, period)
    ma = polynomials.seasonal_product(block.ma, block.sma, period)
    filtered = polynomials.multiply(ar, errors)[:, : errors.shape[1]]
    filtered -= polynomials.zero_tail(filtered, block.memory)
    innovations = polynomials.zero_tail(polynomials.divide(filtered, ma), block.n)
    future_ma_terms = polynomials.slice_steps(
        polynomials.multiply(ma, innovations), block.n, block.horizon.max()
    )
    return {
        "errors": (
            polynomials.extend(errors, block.n, ar, future_ma_terms),
            block.horizon,
        )
    }
