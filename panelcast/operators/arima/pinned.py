"""Fixed-order ARIMA models and cheaper estimators for them."""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import element_at, size

from panelcast.functions.blocks import apply_block_kernel
from panelcast.functions.numbers import CONSTANT_TOLERANCE
from panelcast.kernels.arma import (
    FACTOR_SIGNS,
    ModelSpace,
    make_conditional_filter,
    first_order_deviance,
    fit_conditional,
)
from panelcast.kernels.design import (
    observed_week_mask,
    orthonormalize,
    build_regression,
    regressors,
)
from panelcast.kernels.polynomials import divide, multiply, seasonal_product, zero_tail
from panelcast.layout import Layout
from panelcast.operators.arima.search import CANDIDATE_SCHEMA
from panelcast.operators.packing import SERIES_INPUTS, pack_series

FACTORS = ("ar", "ma", "sar", "sma")
COEFFICIENTS_SCHEMA = ", ".join(f"{factor} array<double>" for factor in FACTORS)
COEFFICIENT_BOUND = 0.99
# Coefficients are grid-searched in pairs over these values so that small models converge to their global optimum.
COEFFICIENT_GRID = np.r_[
    -COEFFICIENT_BOUND, -0.95, np.arange(-9, 10) / 10, 0.95, COEFFICIENT_BOUND
]
_KERNEL_INPUTS = (*SERIES_INPUTS, "d", "sd")


@dataclass(frozen=True)
class Orders:
    """ARIMA(p, d, q)(sp, sd, sq) orders, with an optional `constant` (the mean of the differenced errors)."""

    p: int = 0
    d: int = 0
    q: int = 0
    sp: int = 0
    sd: int = 0
    sq: int = 0
    constant: bool = False

    def __post_init__(self):
        if min(*self.arma, self.d, self.sd) < 0:
            raise ValueError(f"Orders cannot be negative: {self}")

    @property
    def arma(self) -> tuple[int, int, int, int]:
        """The number of coefficients for each of the `FACTORS`."""
        return self.p, self.q, self.sp, self.sq

    def min_rows(self, period: int) -> int:
        """Return the minimum number of rows needed to estimate the model."""
        return self.d + period * self.sd + sum(self.arma) + self.constant + 1

    def space(self, period: int) -> ModelSpace:
        """Return the space of stationary and invertible models with these orders."""
        return ModelSpace(period, max(*self.arma, 1), [COEFFICIENT_BOUND] * 4)


def with_fixed_differencing(packed_df: DataFrame, orders: Orders) -> DataFrame:
    """Add the given differencing orders to packed series as columns `d` and `sd`."""
    return packed_df.selectExpr("*", f"{orders.d} AS d", f"{orders.sd} AS sd")


def build_fixed_order_candidate(
    orders: Orders, layout: Layout, condition: Column
) -> Column:
    """Build a candidate with the given orders and its starting values for each packed row matching `condition`."""
    return apply_block_kernel(
        _start,
        _KERNEL_INPUTS,
        CANDIDATE_SCHEMA,
        condition,
        layout.keys,
        orders=orders,
        period=layout.period,
    )


def to_coefficient_fields(space, partials, orders):
    """Return a kernel's `COEFFICIENTS_SCHEMA` fields with conventional signs, truncated to each model's orders."""
    coefficients = space.coefficients(partials)[0] * FACTOR_SIGNS + 0.0
    return {
        factor: (coefficients[:, i], orders[:, i]) for i, factor in enumerate(FACTORS)
    }


def fit_conditional_squares(
    panel: DataFrame, layout: Layout, orders: Orders, min_rows: int = 0
) -> DataFrame:
    """Fit fixed-order models by conditional sum of squares (CSS), setting pre-sample values and innovations to 0.

    Returns the coefficient arrays, `css`, `sigma2`, `n_obs` and `converged`. Regressor effects are first removed
    by ordinary least squares. If no residual variation remains after differencing, all estimates are 0.
    """
    has_min_rows = size("series_dates") >= max(min_rows, orders.min_rows(layout.period))
    result_schema = f"{COEFFICIENTS_SCHEMA}, css double, sigma2 double, n_obs int, converged boolean"
    fit = apply_block_kernel(
        _conditional_squares,
        _KERNEL_INPUTS,
        result_schema,
        named_by=layout.keys,
        orders=orders,
        period=layout.period,
    )
    packed_df = with_fixed_differencing(pack_series(panel, layout), orders)
    return (
        packed_df.filter(has_min_rows)
        .select(*layout.keys, fit.alias("fit"))
        .select(*layout.keys, "fit.*")
    )


def fit_ar1_errors(panel: DataFrame, layout: Layout, min_rows: int = 20) -> DataFrame:
    """Fit a regression with AR(1) errors by alternating least squares (Cochrane and Orcutt, 1949).

    Returns `rho`, `intercept`, `beta` and `converged`, plus the `last_date` and `last_error` needed for forecasting.
    """
    packed_df = pack_series(panel, layout).filter(size("series_dates") >= min_rows)
    result_schema = "rho double, intercept double, beta array<double>, last_error double, converged boolean"
    fit = apply_block_kernel(
        _alternate, SERIES_INPUTS, result_schema, named_by=layout.keys
    )
    last_date = element_at("series_dates", -1).alias("last_date")
    return packed_df.withColumn("fit", fit).select(*layout.keys, last_date, "fit.*")


def _minimize_css(regression, errors, orders, space):
    """Grid-search each pair of coefficients with the others fixed at 0, then optimize from the best point."""
    is_free = np.arange(space.limits.shape[1]) < np.array(orders.arma)[:, None]
    axes = np.eye(is_free.sum())
    n_grid_dims = min(is_free.sum(), 2)
    grid = np.array(list(product(COEFFICIENT_GRID, repeat=n_grid_dims)))
    points = np.concatenate(
        [
            grid @ axes[list(dims)]
            for dims in combinations(range(len(axes)), n_grid_dims)
        ]
    )
    grid_partials = np.zeros((len(points), *is_free.shape))
    grid_partials[:, is_free] = np.clip(points / space.limits[is_free], -1, 1)
    compute_innovations = make_conditional_filter(
        space, errors[:, None], regression.length
    )
    grid_css = [
        np.vecdot(innovations, innovations)[:, 0]
        for innovations in map(compute_innovations, grid_partials[:, None])
    ]
    start_params = grid_partials[np.argmin(grid_css, axis=0)]
    series_orders = np.tile(orders.arma, (len(regression.length), 1))
    partials, _, converged = fit_conditional(
        space,
        errors,
        regression.length,
        regression.least_rss,
        series_orders,
        start_params,
        1e-6,
    )
    return partials, converged


def _start(block, orders, period):
    """Compute starting values by an exact-likelihood grid search for first-order models, or a CSS fit otherwise."""
    n_series = len(block.n)
    space = orders.space(period)
    regression = build_regression(block, orders.constant, period)
    if max(orders.p, orders.q) <= 1 and orders.sp == orders.sq == 0:
        # The exact likelihood flattens at the MA bounds, so the optimizer can stall if it starts there.
        ma_grid = np.r_[COEFFICIENT_GRID, -0.98, 0.98]
        pairs = np.array(
            list(
                product(
                    COEFFICIENT_GRID if orders.p else [0.0],
                    ma_grid if orders.q else [0.0],
                )
            )
        )
        start_params = np.zeros((n_series, *space.limits.shape))
        start_params[:, :2, 0] = (
            pairs[first_order_deviance(regression, pairs).argmin(axis=1)]
            * [-1, 1]
            / COEFFICIENT_BOUND
        )
    else:
        start_params, _ = _minimize_css(regression, regression.residuals, orders, space)
    series_orders = np.tile(orders.arma, (n_series, 1))
    with_constant = np.full(n_series, orders.constant)
    return {
        "orders": series_orders,
        "with_constant": with_constant,
        "start": start_params,
        "searched": np.ones(n_series, bool),
    }


def _conditional_squares(block, orders, period):
    """Minimize the CSS, then recompute the reported value by direct recursion because the FFT is approximate."""
    space = orders.space(period)
    regression = build_regression(block, orders.constant, period)
    errors = regression.residuals
    has_variation = np.abs(errors).max(axis=1) > CONSTANT_TOLERANCE
    partials, converged = _minimize_css(regression, errors, orders, space)
    partials = partials * has_variation[:, None, None]
    ar, ma, sar, sma = space.coefficients(partials)[0].swapaxes(0, 1)
    filtered = multiply(
        seasonal_product(ar, sar, period), errors * has_variation[:, None]
    )
    innovations = zero_tail(
        divide(filtered, seasonal_product(ma, sma, period)), regression.length
    )
    css = np.vecdot(innovations, innovations)
    coefficients = to_coefficient_fields(
        space, partials, np.tile(orders.arma, (len(css), 1))
    )
    n_obs = regression.n_obs
    return {
        **coefficients,
        "css": css,
        "sigma2": css / n_obs,
        "n_obs": n_obs,
        "converged": converged,
    }


def _alternate(block, max_passes=500, settled=1e-9):
    """Alternate OLS on quasi-differenced data with re-estimating `rho` until it changes by less than `settled`."""
    levels = np.concatenate(
        [np.ones_like(block.y)[:, None], regressors(block), block.y[:, None]], axis=1
    )
    observed_mask = observed_week_mask(block)[:, None]
    pair_mask = observed_mask[..., 1:] * observed_mask[..., :-1]
    current = levels[..., 1:] * pair_mask
    lagged = levels[..., :-1] * pair_mask
    rho = np.zeros(len(levels))
    weights = np.ones(levels.shape[:2])
    active_rows = np.arange(len(levels))
    for _ in range(max_passes):
        quasi_differenced = (
            current[active_rows] - rho[active_rows, None, None] * lagged[active_rows]
        )
        basis, to_basis = orthonormalize(quasi_differenced[:, :-1])
        weights[active_rows, :-1] = -np.vecmat(
            np.matvec(basis, quasi_differenced[:, -1]), to_basis
        )
        errors = np.vecmat(weights[active_rows], current[active_rows])
        lagged_errors = np.vecmat(weights[active_rows], lagged[active_rows])
        lagged_rss = np.vecdot(lagged_errors, lagged_errors)
        previous_rho = rho[active_rows]
        rho[active_rows] = np.where(
            lagged_rss < CONSTANT_TOLERANCE**2,
            0.0,
            np.clip(
                np.vecdot(errors, lagged_errors) / lagged_rss,
                -COEFFICIENT_BOUND,
                COEFFICIENT_BOUND,
            ),
        )
        active_rows = active_rows[np.abs(rho[active_rows] - previous_rho) >= settled]
        if not len(active_rows):
            break
    last_error = np.vecmat(weights, levels * observed_mask)[
        np.arange(len(levels)), block.n - 1
    ]
    fit = {
        "rho": rho,
        "intercept": -weights[:, 0],
        "beta": -weights[:, 1:-1],
        "last_error": last_error,
    }
    return fit | {"converged": ~np.isin(np.arange(len(levels)), active_rows)}
