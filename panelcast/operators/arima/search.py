"""ARMA order search for series with known differencing orders (Hyndman and Khandakar, 2008)."""

import math
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column

from panelcast.functions.blocks import apply_block_kernel
from panelcast.kernels.arma import (
    ModelSpace,
    compute_regression_errors,
    first_order_deviance,
    fit_conditional,
    refit_regression,
)
from panelcast.kernels.design import RESERVED_OBSERVATIONS, build_regression
from panelcast.kernels.toeplitz import fft_size
from panelcast.layout import Layout
from panelcast.operators.packing import SERIES_INPUTS

CANDIDATE_SCHEMA = "orders array<int>, with_constant boolean, start array<array<double>>, searched boolean"

# Minimum root modulus for a selected model's polynomials in the backshift operator B.
MIN_ROOT = 1.01
# Orders are written (ar, ma, seasonal ar, seasonal ma).
MAX_ORDERS = (5, 5, 2, 2)
PILOT_ORDERS = (1, 1, 1, 0)
INITIAL_ORDERS = ((0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1), (2, 2, 1, 1))
# A move changes one or both non-seasonal orders by 1, or else one or both seasonal orders.
NEIGHBOUR_OFFSETS = np.array(
    [move for move in product((-1, 0, 1), repeat=4) if any(move[:2]) != any(move[2:])]
)
MAX_MODELS = 94
# Candidate deviances are only used for ranking and are never reported, so a loose tolerance is enough.
RANKING_TOLERANCE = 0.02
# Scores equal to this many decimals are tied. The earlier candidate wins, so rounding error cannot decide the result.
TIE_DECIMALS = 4


def build_stable_model_space(period: int) -> ModelSpace:
    """Return the search space of models that satisfy `MIN_ROOT`, with a small margin for rounding error."""
    radius = 1 / (MIN_ROOT + 3e-5)
    return ModelSpace(
        period, max(MAX_ORDERS), [radius, radius, radius**period, radius**period]
    )


def propose_candidates(layout: Layout, condition: Column) -> list[Column]:
    """Return the candidate models, simplest first, for a packed row with differencing orders `d` and `sd`.

    One comes from the stepwise search. That search ranks by conditional sum of squares, which is unreliable for
    MA terms near the invertibility boundary, so the best model with at most one coefficient is also included.
    `searched` is false if the search stopped at `MAX_MODELS` instead of converging to a local optimum.
    """
    inputs = [*SERIES_INPUTS, "d", "sd"]
    kernels = (_search_simple_models, _run_stepwise_search)
    return [
        apply_block_kernel(
            kernel,
            inputs,
            CANDIDATE_SCHEMA,
            condition,
            layout.keys,
            period=layout.period,
        )
        for kernel in kernels
    ]


def _get_constant_options(block, period):
    """Return two options per series and their regressions: with a mean or drift (if allowed), and without.

    The options are compared by AICc. If a series is too short to compute AICc with a mean, both include the mean.
    """
    n_differences = block.d + block.sd
    aicc_undefined = (
        block.n - np.count_nonzero(block.gaps, axis=1) < RESERVED_OBSERVATIONS
    )
    constant_options = np.column_stack(
        [n_differences < 2, (n_differences == 0) & aicc_undefined]
    )
    return constant_options, [
        build_regression(block, with_constant, period)
        for with_constant in constant_options.T
    ]


def _run_stepwise_search(block, period):
    """Estimate the regression once under a pilot model, then search for the best ARMA orders on its errors.

    Whether to include the constant is decided last, using the selected orders.
    """
    space = build_stable_model_space(period)
    all_series_idx = np.arange(len(block.n))
    constant_options, regressions = _get_constant_options(block, period)
    regression = regressions[0]
    n_observed = block.n - np.count_nonzero(block.gaps, axis=1)
    max_orders = np.minimum(MAX_ORDERS, n_observed[:, None] // (3 * space.spacing)) * [
        1,
        1,
        period > 1,
        period > 1,
    ]

    def score(errors, series_idx, orders, start):
        length = regression.length[series_idx]
        min_rss = regression.least_rss[series_idx]
        fitted, deviance, _ = fit_conditional(
            space, errors[series_idx], length, min_rss, orders, start, RANKING_TOLERANCE
        )
        aicc = regression.aicc(
            deviance * regression.n_obs[series_idx] / length,
            orders.sum(axis=1),
            series_idx,
        )
        return fitted, aicc.round(TIE_DECIMALS)

    white_noise = np.zeros((len(all_series_idx), *space.limits.shape))
    pilot, _ = score(
        regression.residuals,
        all_series_idx,
        np.minimum(PILOT_ORDERS, max_orders),
        white_noise,
    )
    orders, partials, converged = _hill_climb_orders(
        partial(score, compute_regression_errors(space, regression, pilot)),
        max_orders,
        white_noise,
    )

    scores = [
        reg.aicc(refit_regression(space, reg, partials).deviance, orders.sum(axis=1))
        for reg in regressions
    ]
    with_constant = constant_options[
        all_series_idx, np.round(scores, TIE_DECIMALS).argmin(axis=0)
    ]
    return {
        "orders": orders,
        "with_constant": with_constant,
        "start": partials,
        "searched": converged,
    }


def _hill_climb_orders(score, max_orders, start):
    """Starting from `INITIAL_ORDERS`, move each series to its best unvisited neighbour until AICc stops improving.

    Each iteration is vectorised across series, and neighbours are warm-started from the current best coefficients.
    """
    best_scores = np.full(len(max_orders), np.inf)
    best_orders = np.zeros_like(max_orders)
    partials = start.copy()
    visited = np.zeros((len(max_orders), *np.add(MAX_ORDERS, 1)), bool)
    series_idx, orders = _filter_new_proposals(
        np.minimum(INITIAL_ORDERS, max_orders[:, None]), max_orders, visited
    )
    while len(series_idx):
        visited[series_idx, *orders.T] = True
        fitted, scores = score(series_idx, orders, partials[series_idx])
        sorted_idx = np.lexsort((scores, series_idx))
        best_idx = sorted_idx[np.unique(series_idx[sorted_idx], return_index=True)[1]]
        best_idx = best_idx[scores[best_idx] < best_scores[series_idx[best_idx]]]
        improved = series_idx[best_idx]
        best_scores[improved], best_orders[improved], partials[improved] = (
            scores[best_idx],
            orders[best_idx],
            fitted[best_idx],
        )
        series_idx, orders = _filter_new_proposals(
            best_orders[:, None] + NEIGHBOUR_OFFSETS, max_orders, visited
        )
    return best_orders, partials, visited.sum(axis=(1, 2, 3, 4)) < MAX_MODELS


def _filter_new_proposals(proposals, max_orders, visited):
    """Return the series indices and orders of valid, unvisited `proposals`, given as (series, proposal, factor)."""
    eligible = ((proposals >= 0) & (proposals <= max_orders[:, None])).all(axis=2)
    series_idx, proposal_idx = np.nonzero(eligible)
    eligible[series_idx, proposal_idx] = ~visited[
        series_idx, *proposals[series_idx, proposal_idx].T
    ]
    eligible &= (
        eligible.cumsum(axis=1) + visited.sum(axis=(1, 2, 3, 4))[:, None] <= MAX_MODELS
    )
    return np.nonzero(eligible)[0], proposals[eligible]


def _search_simple_models(block, period):
    """Grid search white noise, AR(1) and MA(1) error models, with and without a constant, by exact AICc."""
    space = build_stable_model_space(period)
    all_series_idx = np.arange(len(block.n))
    constant_options, regressions = _get_constant_options(block, period)
    # Use enough grid points that the nearest is within about one unit of deviance of any optimum.
    n_points = math.ceil(0.75 * math.sqrt(fft_size(block.y.shape[1])))
    magnitudes = np.sin(np.linspace(0, math.asin(space.radii[0]), n_points + 1)[1:])
    grid = np.array(
        [
            (0.0, 0.0),
            *(
                sign * magnitude * axis
                for axis in np.eye(2)
                for sign in (1, -1)
                for magnitude in magnitudes
            ),
        ]
    )

    n_arma = np.count_nonzero(grid, axis=1)[:, None]
    scores = np.concatenate(
        [reg.aicc(first_order_deviance(reg, grid).T, n_arma) for reg in regressions]
    )
    option_idx, grid_idx = np.divmod(
        scores.round(TIE_DECIMALS).argmin(axis=0), len(grid)
    )
    start = np.zeros((len(all_series_idx), *space.limits.shape))
    start[:, :2, 0] = np.clip(grid[grid_idx] * [-1, 1] / space.radii[:2], -1, 1).round(
        12
    )
    orders = np.count_nonzero(start, axis=2)
    with_constant = constant_options[all_series_idx, option_idx]
    return {
        "orders": orders,
        "with_constant": with_constant,
        "start": start,
        "searched": np.ones(len(start), bool),
    }
