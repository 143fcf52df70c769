"""Point forecasts and standard errors from fitted ARIMA models."""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from numpy.fft import irfft, rfft
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, when

from panelcast.functions.blocks import apply_block_kernel, expand_struct
from panelcast.functions.dates import calendar_parts
from panelcast.functions.frames import null_safe_join
from panelcast.functions.numbers import is_finite, weighted_sum
from panelcast.kernels import polynomials
from panelcast.kernels.design import expected_errors, regressors
from panelcast.kernels.toeplitz import ToeplitzCovariance, autocovariance, fft_size
from panelcast.layout import (
    FORECAST_COLUMN,
    DEFAULT_HORIZON,
    NOISE_COLUMN,
    DEFAULT_SEED,
    Layout,
)
from panelcast.operators.arima.fitting import fit_models
from panelcast.operators.arima.pinned import FACTORS, Orders, fit_ar1_errors
from panelcast.operators.packing import SERIES_COLUMNS, SERIES_INPUTS
from panelcast.operators.quality import raise_series_error
from panelcast.operators.series import (
    explode_forecast_steps,
    require_horizon,
    step_date,
)
from panelcast.operators.weekly import with_features

EXPECTED_NOISE = 0.5
_PROJECTION_FIELDS = ("future_errors", "std_errors", "gap_errors")


def forecast(
    panel: DataFrame,
    layout: Layout,
    horizon: int = DEFAULT_HORIZON,
    *,
    orders: Orders | None = None,
    start: str = "next",
    future: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit every series and return its keys, forecast dates and point forecasts. See `fit_models` and `predict`."""
    steps = predict(
        fit_models(panel, layout, orders),
        layout,
        horizon,
        start=start,
        future=future,
        seed=seed,
    )
    return steps.select(*layout.keys, layout.date, FORECAST_COLUMN)


def predict(
    fitted: DataFrame,
    layout: Layout,
    horizon: int = DEFAULT_HORIZON,
    *,
    start: str = "next",
    future: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Expand fitted series to one row per `step`, with its date, regressors, point forecast and `std_error`.

    Dates and standard regressors are generated automatically. `future` is joined on the series keys and `step` to add
    or override columns, and must supply any other regressors. A missing regressor raises an error identifying the
    series. Forecasts are not clipped at zero.

    `basis` gives the source of each forecast: 'model' (the fitted model), 'constant' (a constant model's stored level),
    'last_value' (the series is too short for its model) or 'no_model' (the forecast is null).
    """
    steps = with_projection(fitted, layout, horizon).select(
        "*", explode_forecast_steps(horizon)
    )
    steps = with_features(
        steps.withColumn(layout.date, step_date(start)),
        layout.keys,
        seed,
        date=layout.date,
    )
    if future is not None:
        join_keys = [*layout.keys, "step"]
        steps = null_safe_join(
            steps.drop(*set(future.columns) - set(join_keys)), future, join_keys, "left"
        )
    effect = weighted_sum(col("beta"), layout.regressors)
    effect = when(is_finite(effect), effect).otherwise(
        raise_series_error(layout, "lacks a future regressor")
    )
    fallback = expr(
        "CASE basis WHEN 'constant' THEN level WHEN 'last_value' THEN last_value END"
    )
    point_forecast = when(
        col("basis") == "model", expr("future_errors[step - 1]") + effect
    ).otherwise(fallback)
    std_error = expr(
        "if(basis = 'constant' AND last_value = level, 0d, std_errors[step - 1])"
    )
    return steps.withColumns(
        {FORECAST_COLUMN: point_forecast, "std_error": std_error}
    ).drop(*SERIES_COLUMNS, *_PROJECTION_FIELDS)


def with_projection(fitted: DataFrame, layout: Layout, horizon: int) -> DataFrame:
    """Add the expected `future_errors` and `gap_errors`, plus `std_errors`, `basis`, `last_date` and `last_value`."""
    projection = apply_block_kernel(
        _project,
        [
            *SERIES_INPUTS,
            "d",
            "sd",
            *FACTORS,
            "beta",
            "sigma2",
            "coalesce(constant, 0d) AS constant",
        ],
        ", ".join(f"{name} array<double>" for name in _PROJECTION_FIELDS),
        expr(
            f"status = 'ok' AND size(series_y) - size(series_gaps) > d + {layout.period} * sd"
        ),
        layout.keys,
        period=layout.period,
        horizon=require_horizon(horizon),
    )
    last_observation = {
        "last_date": element_at("series_dates", -1),
        "last_value": element_at("series_y", -1),
    }
    fallback = "if(status IN ('constant', 'no_model'), status, 'last_value')"
    basis = expr(f"if(future_errors IS NULL, {fallback}, 'model')")
    return expand_struct(fitted, projection).withColumns(
        {**last_observation, "basis": basis}
    )


def with_intervals(steps: DataFrame, levels: Sequence[int] = (80, 95)) -> DataFrame:
    """Add the Gaussian prediction interval bounds `lo_<level>` and `hi_<level>` to the output of `predict`."""
    bounds = {}
    for level in levels:
        margin = round(NormalDist().inv_cdf(0.5 + level / 200), 6) * col("std_error")
        bounds |= {
            f"lo_{level}": col(FORECAST_COLUMN) - margin,
            f"hi_{level}": col(FORECAST_COLUMN) + margin,
        }
    return steps.withColumns(bounds)


def with_point_forecast(steps: DataFrame, layout: Layout) -> DataFrame:
    """Add each `step`'s date and its forecast from `intercept`, `beta` and `error`, with noise fixed at its mean."""
    features = steps.withColumn(layout.date, step_date())
    features = features.withColumns(
        {**calendar_parts(layout.date), NOISE_COLUMN: lit(EXPECTED_NOISE)}
    )
    regression = col("intercept") + weighted_sum(col("beta"), layout.regressors)
    return features.withColumn(FORECAST_COLUMN, regression + col("error"))


def forecast_with_ar1_errors(
    panel: DataFrame, layout: Layout, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Fit and forecast a regression with AR(1) errors. The last error decays by a factor of `rho` per `step`."""
    steps = fit_ar1_errors(panel, layout).select("*", explode_forecast_steps(horizon))
    steps = steps.withColumn("error", F.pow("rho", "step") * col("last_error"))
    return with_point_forecast(steps, layout).select(
        *layout.keys, "step", layout.date, "rho", FORECAST_COLUMN
    )


def _project(block, period, horizon):
    """Return the best linear predictions of the regression errors, conditional on the observed weeks only."""
    differencing_poly = polynomials.with_unit_roots(
        np.ones((len(block.n), 1)), block.d, block.sd, period
    )
    if block.gaps.size:
        errors = expected_errors(
            block, block, block.constant, block.beta, period, horizon
        )
        future_errors = polynomials.slice_steps(errors, block.n, horizon)
    else:
        errors = block.y - np.vecmat(block.beta, regressors(block))
        future_errors = polynomials.extend(
            errors,
            block.n,
            differencing_poly,
            _forecast_differenced_errors(block, errors, period, horizon),
        )

    ar = polynomials.multiply(
        differencing_poly, polynomials.seasonal_product(-block.ar, -block.sar, period)
    )
    ma = polynomials.seasonal_product(block.ma, block.sma, period)
    impulse_response = polynomials.divide(polynomials.slice_steps(ma, 0, horizon), ar)
    std_errors = np.sqrt(block.sigma2[:, None] * np.cumsum(impulse_response**2, axis=1))
    gap_errors = np.take_along_axis(errors, block.gaps - 1, axis=1), np.count_nonzero(
        block.gaps, axis=1
    )
    return {
        "future_errors": future_errors,
        "std_errors": std_errors,
        "gap_errors": gap_errors,
    }


def _forecast_differenced_errors(block, errors, period, horizon):
    """Forecast the differenced regression errors of series with no missing weeks."""
    differenced, length = polynomials.difference(
        errors, block.n, block.d, block.sd, period
    )
    centred = polynomials.zero_tail(differenced - block.constant[:, None], length)
    covariances = autocovariance(block, period, fft_size(errors.shape[1]) + horizon)
    weights = ToeplitzCovariance(covariances, length).solve(centred[:, None])[:, 0]
    n_fft = fft_size(2 * covariances.shape[1])
    predicted = irfft(rfft(covariances, n_fft) * rfft(weights, n_fft))
    return polynomials.slice_steps(predicted, length, horizon) + block.constant[:, None]
