"""Tests for the NumPy kernels used by the model stages."""

from types import SimpleNamespace

import numpy as np
import pytest
from pytest import approx

from panelcast.kernels import optimize
from panelcast.kernels.arma import (
    ModelSpace,
    first_order_deviance,
    fit_conditional,
    fit_exact,
)
from panelcast.kernels.design import (
    DifferencedRegression,
    GappedRegression,
    expected_errors,
)
from panelcast.kernels.optimize import minimize
from panelcast.kernels.polynomials import zero_tail
from panelcast.kernels.toeplitz import ToeplitzCovariance
from panelcast.operators.arima import search
from tests import dense
from tests.awkward import arma

MODEL_SPACE = ModelSpace(52, 5, [0.99, 0.99, 0.6, 0.6])


def make_intercept_only_regression(*series: np.ndarray) -> DifferencedRegression:
    y, n_series = np.array(series), len(series)
    zeros = np.zeros(n_series, int)
    empty = np.zeros((n_series, 0), int)
    block = SimpleNamespace(
        y=y, x=empty[:, :, None], gaps=empty, n=zeros + y.shape[1], d=zeros, sd=zeros
    )
    return DifferencedRegression(block, True, 52)


def make_single_series_block(
    y: np.ndarray, d: int = 0, sd: int = 0, missing_indices=()
) -> SimpleNamespace:
    fields = {
        "y": y,
        "x": np.zeros((0, 1)),
        "gaps": np.array(missing_indices, int) + 1,
        "n": len(y),
        "d": d,
        "sd": sd,
    }
    return SimpleNamespace(
        **{name: np.array([value]) for name, value in fields.items()}
    )


def test_minimize_respects_bounds_and_fixed_parameters():
    targets = np.array([[0.3, -0.2], [2.0, 0.0], [0.3, -0.2]])
    hessian = np.array([[2.0, 1.0], [1.0, 2.0]])

    def quadratic_objective(points, rows):
        gradient = (points - targets[rows]) @ hessian
        return np.vecdot(gradient, points - targets[rows]) / 2, gradient

    free_mask = np.array([[True, True], [True, True], [True, False]])
    solution, _, converged = minimize(
        quadratic_objective, np.zeros((3, 2)), free_mask, np.ones((3, 2)), 1e-12
    )
    assert (
        solution == approx(np.array([[0.3, -0.2], [1.0, 0.5], [0.2, 0.0]]), abs=1e-5)
        and converged.all()
    )


def test_optimizer_and_stepwise_search_report_non_convergence_at_limits(monkeypatch):
    block = make_single_series_block(arma(200, ar=[0.6, -0.5], ma=[0.4]))
    fit_args = (
        MODEL_SPACE,
        DifferencedRegression(block, True, 52),
        np.array([[2, 1, 0, 0]]),
        np.zeros((1, 4, 5)),
        1e-6,
    )
    assert (
        fit_exact(*fit_args)[2].all()
        and search._run_stepwise_search(block, 52)["searched"].all()
    )
    monkeypatch.setattr(optimize, "MAX_STEPS", 2)
    monkeypatch.setattr(search, "MAX_MODELS", 5)
    assert (
        not fit_exact(*fit_args)[2].any()
        and not search._run_stepwise_search(block, 52)["searched"].any()
    )


@pytest.mark.parametrize("d, sd", [(0, 0), (1, 0), (2, 0), (0, 1), (1, 1)])
@pytest.mark.parametrize("holes", [[], [0, 3, *range(70, 200), 230, 299]])
def test_filter_matches_dense_likelihood_and_conditional_means(d, sd, holes):
    coefficients = np.array([[0.5, -0.2], [0.4, 0.0], [0.3, 0.0], [-0.4, 0.1]])
    model = dict(
        zip(("ar", "ma", "sar", "sma"), coefficients), d=d, sd=sd, constant=None
    )
    y = 500 + 10 * np.cumsum(arma(300))
    missing_mask = np.isin(np.arange(318), [*holes, *range(300, 318)])
    block = make_single_series_block(y, d, sd, holes)
    fit = GappedRegression(block, False, 52).exact_fit(
        coefficients[None], np.array([0])
    )
    assert fit.deviance[0] == approx(
        -2 * dense.marginalize_missing_weeks(model, y, missing_mask[:300])[0], abs=1e-5
    )

    batched_model = SimpleNamespace(
        **{name: np.array([value]) for name, value in model.items()}
    )
    expected = dense.marginalize_missing_weeks(
        model | {"constant": 0.5}, np.pad(y, (0, 18)), missing_mask
    )[1]
    assert expected_errors(
        block, batched_model, np.array([0.5]), np.zeros((1, 0)), 52, 18
    )[0] == approx(expected, abs=1e-3)


def test_overparameterized_fits_are_independent_of_batching():
    regression = make_intercept_only_regression(
        *(arma(200, seed=seed) ** 3 for seed in range(40))
    )

    def fit_batch(rows):
        orders = np.tile([5, 5, 1, 1], (len(rows), 1))
        initial_params = np.zeros((len(rows), 4, 5))
        inputs = (
            regression.residuals[rows],
            regression.length[rows],
            regression.least_rss[rows],
        )
        return fit_conditional(MODEL_SPACE, *inputs, orders, initial_params, 0.02)[0]

    assert np.array_equal(
        fit_batch(np.arange(40)),
        np.concatenate([fit_batch([row]) for row in range(40)]),
    )


def test_toeplitz_solver_handles_variable_length_batch():
    matrix = dense.build_covariance_matrix(
        {"ar": [0.8], "ma": [-0.3], "sma": [0.5]}, 150
    )
    lengths = np.array([150, 1, 60])
    values = zero_tail(np.random.default_rng(0).standard_normal((3, 1, 150)), lengths)
    covariance = ToeplitzCovariance(np.tile(matrix[0], (3, 1)), lengths)
    for row, n in enumerate(lengths):
        assert covariance.solve(values)[row, 0, :n] == approx(
            np.linalg.solve(matrix[:n, :n], values[row, 0, :n])
        )
        assert covariance.log_determinant[row] == approx(
            np.linalg.slogdet(matrix[:n, :n])[1]
        )


def test_long_series_likelihood_matches_ar1_closed_form():
    y = np.random.default_rng(0).standard_normal(100_000)
    ar = 0.9
    covariance = ToeplitzCovariance(
        ar ** np.arange(len(y))[None] / (1 - ar**2), np.array([len(y)])
    )
    assert covariance.log_determinant == approx(-np.log(1 - ar**2))
    sum_of_squares = (1 - ar**2) * y[0] ** 2 + np.sum((y[1:] - ar * y[:-1]) ** 2)
    assert y @ covariance.solve(y[None, None])[0, 0] == approx(sum_of_squares)


def test_first_order_deviance_matches_dense_reference():
    y = 10 + arma(90, ar=[0.5])
    pairs = np.array([(0.0, 0.0), (0.9, 0.0), (0.0, -0.99), (-0.4, 0.7)])
    matrices = [
        dense.build_covariance_matrix({"ar": [ar], "ma": [ma]}, 90) for ar, ma in pairs
    ]
    expected = [
        -2 * dense.compute_gls_loglik(np.ones((90, 1)), y, matrix)
        for matrix in matrices
    ]
    assert first_order_deviance(make_intercept_only_regression(y), pairs)[0] == approx(
        expected, abs=1e-3
    )


def test_exact_fit_on_noiseless_series_returns_computable_likelihood():
    y = np.arange(120.0) ** 3
    initial_params = np.zeros((1, 4, 5))
    initial_params[0, 0, :3], initial_params[0, 1, :3] = [-1, 1, -1], [1, 1, 1]
    partials, fit, converged = fit_exact(
        MODEL_SPACE,
        make_intercept_only_regression(y),
        np.array([[3, 3, 0, 0]]),
        initial_params,
        0.01,
    )
    ar, ma, _, _ = MODEL_SPACE.coefficients(partials)[0][0]
    matrix = dense.build_covariance_matrix({"ar": -ar, "ma": ma}, 120)
    assert fit.deviance[0] == approx(
        -2 * dense.compute_gls_loglik(np.ones((120, 1)), y, matrix), abs=0.01
    )
    assert not converged[0]
