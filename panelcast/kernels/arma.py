"""Fit seasonal ARMA errors by conditional sum of squares or exact maximum likelihood.

A model is an array of shape (factor, lag) over the factors ar, ma, sar and sma, each written 1 + sum(c * B^lag).
The optimizer works on the factors' partial autocorrelations, whose bounds [-1, 1] cover exactly the
models with admissible roots. Filters are applied via the FFT, so their cost is independent of
the orders and the period.
"""

import numpy as np
from numpy.fft import hfft, irfft, rfft

from panelcast.kernels.design import RegressionFit
from panelcast.kernels.optimize import minimize
from panelcast.kernels.polynomials import zero_tail
from panelcast.kernels.toeplitz import ToeplitzCovariance, fft_size

# By convention AR polynomials subtract their coefficients and MA polynomials add theirs.
FACTOR_SIGNS = np.array([-1.0, 1.0, -1.0, 1.0])[:, None]
# Series are exponentially damped to this fraction over one FFT length to suppress circular wraparound.
DECAY_TOLERANCE = 1e-5
# Above this ratio of a spectrum's mean to its harmonic mean, double precision is too low for the exact likelihood.
MAX_CONDITION = 1e8
# Finite-difference step for derivatives with respect to a partial autocorrelation.
FINITE_DIFF_STEP = 1e-6


class ModelSpace:
    """Models of up to `order` lags per factor whose inverse roots stay within each factor's radius."""

    def __init__(self, period, order, radii):
        self.spacing = np.array([1, 1, period, period])
        self.radii = np.array(radii)
        self.lags = self.spacing[:, None] * np.arange(order + 1)
        self.limits = self.radii[:, None] ** np.arange(1, order + 1)

    def memory(self, seasonal):
        """Return the steps needed for any AR impulse response to decay, including seasonal AR only if `seasonal`."""
        steps = -16.0 * self.spacing / np.log(self.radii)
        return max(steps[0], steps[2]) if seasonal else steps[0]

    def coefficients(self, partials):
        """Return the coefficients and a function that backpropagates a gradient to the partials."""
        stages = [partials[..., :0]]
        for lag in range(partials.shape[-1]):
            previous = stages[-1]
            partial = partials[..., lag, None]
            stages.append(
                np.concatenate(
                    [previous + partial * previous[..., ::-1], partial], axis=-1
                )
            )

        def backward(gradient):
            gradient = gradient * self.limits
            for lag in range(partials.shape[-1] - 1, 0, -1):
                reversed_gradient = gradient[..., lag - 1 :: -1]
                gradient[..., lag] += (reversed_gradient * stages[lag]).sum(axis=-1)
                gradient[..., :lag] += partials[..., lag, None] * reversed_gradient
            return gradient

        return stages[-1] * self.limits, backward

    def response(self, n_fft, decay=1.0):
        """Return a function that evaluates the AR and MA polynomials at the FFT frequencies, given the partials.

        Its third return value maps an objective's sensitivity to log(MA/AR) to the objective's gradient.
        """
        powers = np.exp(
            self.lags[:, :, None]
            * (np.log(decay) - 2j * np.pi * np.arange(n_fft // 2 + 1))
            / n_fft
        )
        bin_weights = np.r_[1.0, np.full(n_fft // 2 - 1, 2.0), 1.0] / n_fft
        adjoint = (
            (powers[:, 1:].conj() * bin_weights * FACTOR_SIGNS[:, :, None])
            .view(float)
            .mT
        )

        def evaluate(partials):
            coefficients, to_partials = self.coefficients(partials)
            monic = np.concatenate(
                [np.ones((len(partials), 4, 1)), coefficients], axis=2
            )
            factors = (monic.swapaxes(0, 1) @ powers.view(float)).view(complex)

            def backward(sensitivity):
                return to_partials(
                    ((sensitivity / factors).view(float) @ adjoint).swapaxes(0, 1)
                )

            return factors[0] * factors[2], factors[1] * factors[3], backward

        return evaluate

    def descend(self, objective, start, orders, n_obs, tolerance):
        """Minimize a deviance over the first `orders` lags of each factor."""
        free_mask = np.arange(start.shape[-1]) < orders[:, :, None]
        information = (
            n_obs[:, None, None] * self.limits**2 / (1.05 - (start * self.limits) ** 2)
        )
        return minimize(objective, start, free_mask, 2.0 * information, tolerance)


def make_conditional_filter(space, columns, length):
    """Return a function that maps partials to the innovations of `columns`, assuming zero presample values."""
    width = columns.shape[-1]
    n_fft = fft_size(width)
    damping = DECAY_TOLERANCE ** (np.arange(width) / n_fft)
    spectra = rfft(columns * damping, n_fft)
    response = space.response(n_fft, DECAY_TOLERANCE)
    inverse_damping = (np.arange(width) < length[:, None, None]) / damping

    def compute_innovations(partials):
        ar, ma, _ = response(partials)
        return irfft(spectra * (ar / ma)[:, None])[..., :width] * inverse_damping

    return compute_innovations


def refit_regression(space, regression, partials):
    """Fit the regression under the given error models by conditional least squares, or exactly if weeks are missing."""
    if regression.has_gaps:
        return regression.exact_fit(
            space.coefficients(partials)[0] * FACTOR_SIGNS, np.arange(len(partials))
        )
    innovations = make_conditional_filter(space, regression.columns, regression.length)(
        partials
    )
    return regression.generalized_fit(innovations @ innovations.mT)


def compute_regression_errors(space, regression, partials):
    """Return the differenced errors of the fit from `refit_regression`."""
    if regression.has_gaps:
        return regression.errors(space.coefficients(partials)[0] * FACTOR_SIGNS)
    return np.vecmat(
        refit_regression(space, regression, partials).weights, regression.columns
    )


def fit_conditional(space, errors, length, rss_floor, orders, start, tolerance):
    """Minimize the conditional sum of squares of `errors`.

    Returns the partials, length * log(RSS) and the convergence flags.
    """
    n_fft = fft_size(errors.shape[1])
    damping = DECAY_TOLERANCE ** (np.arange(n_fft) / n_fft)
    spectra = rfft(errors * damping[: errors.shape[1]], n_fft)
    response = space.response(n_fft, DECAY_TOLERANCE)
    weights = (np.arange(n_fft) < length[:, None]) / damping**2

    def objective(partials, rows):
        ar, ma, backward = response(partials)
        filtered = spectra[rows] * ar / ma
        damped = irfft(filtered)
        weighted = damped * weights[rows]
        rss = np.vecdot(damped, weighted) + rss_floor[rows]
        gradient = backward(rfft(weighted).conj() * filtered)
        return (
            length[rows] * np.log(rss),
            gradient * (-2.0 * length[rows] / rss)[:, None, None],
        )

    return space.descend(objective, start, orders, length, tolerance)


def fit_exact(space, regression, orders, start, tolerance):
    """Maximize the exact likelihood, with the regression coefficients and the innovation variance profiled out.

    Returns the partials, the GLS fit with its full deviance, and whether the optimizer converged rather than
    stopping at its iteration limit or near `MAX_CONDITION`.
    """
    width = regression.columns.shape[-1]
    n_fft = fft_size(fft_size(width) + space.memory(seasonal=orders[:, 2].any()))
    response = space.response(n_fft)
    best_deviance = np.full(len(start), np.inf)
    best_rss = np.full(len(start), np.nan)
    best_weights = np.zeros(regression.columns.shape[:2])
    best_cond_ratio = np.zeros(len(start))

    def compute_spectrum(partials):
        ar, ma, backward = response(partials)
        density = (ma * ma.conj()).real / (ar * ar.conj()).real
        cond_ratio = density.mean(axis=1) * (1.0 / density).mean(axis=1) / MAX_CONDITION
        density[cond_ratio > 1] = 1.0
        return density, cond_ratio, backward

    start, ill_conditioned = start.copy(), np.arange(len(start))
    while len(
        ill_conditioned := ill_conditioned[
            compute_spectrum(start[ill_conditioned])[1] > 1
        ]
    ):
        start[ill_conditioned] *= 0.95
    if regression.has_gaps:
        return _fit_exact_kalman(space, regression, orders, start, tolerance)

    def objective(partials, rows):
        density, cond_ratio, backward = compute_spectrum(partials)
        covariance = ToeplitzCovariance(irfft(density), regression.length[rows])
        solved = covariance.solve(regression.columns[rows])
        gram = solved @ regression.columns[rows].mT
        weights, rss, deviance = regression.generalized_fit(gram, rows)
        deviance = np.where(
            cond_ratio > 1, np.inf, deviance + covariance.log_determinant
        )
        improved = deviance < best_deviance[rows]
        for best, current in zip(
            (best_deviance, best_rss, best_weights, best_cond_ratio),
            (deviance, rss, weights, cond_ratio),
        ):
            best[rows[improved]] = current[improved]
        lag_gradient = _deviance_gradient_by_lag(
            covariance, np.vecmat(weights, solved), rss / regression.n_obs[rows]
        )
        return deviance, backward(
            2.0 * hfft(lag_gradient, n_fft)[:, : n_fft // 2 + 1] * density
        )

    partials, deviance, converged = space.descend(
        objective, start, orders, regression.n_obs, tolerance
    )
    return (
        partials,
        RegressionFit(best_weights, best_rss, deviance),
        converged & (best_cond_ratio < 0.5),
    )


def _deviance_gradient_by_lag(covariance, solved_errors, sigma2):
    """Return the derivative of the exact deviance with respect to each diagonal of the covariance matrix.

    This is the sum along that diagonal of the inverse matrix, minus the lagged products of the solved errors.
    """
    width = solved_errors.shape[-1]
    n_fft = fft_size(2 * width)
    spectra = rfft(solved_errors, n_fft)
    return (
        covariance.inverse_diagonal_sums(n_fft)
        - irfft(spectra * spectra.conj() / sigma2[:, None])
    )[:, :width]


def _fit_exact_kalman(space, regression, orders, start, tolerance):
    """Implement `fit_exact` with the Kalman filter, batching each model with its finite-difference perturbations."""
    free_mask = np.arange(start.shape[-1]) < orders[:, :, None]

    def fit(partials, rows):
        return regression.exact_fit(
            space.coefficients(partials)[0] * FACTOR_SIGNS, rows
        )

    def objective(partials, rows):
        model, factor, lag = free_indices = np.nonzero(free_mask[rows])
        perturbed = partials[model]
        steps = np.where(
            partials[free_indices] > 0, -FINITE_DIFF_STEP, FINITE_DIFF_STEP
        )
        perturbed[np.arange(len(model)), factor, lag] += steps
        deviance = fit(
            np.concatenate([partials, perturbed]), np.r_[rows, rows[model]]
        ).deviance
        gradient = np.zeros_like(partials)
        gradient[free_indices] = (deviance[len(rows) :] - deviance[model]) / steps
        return deviance[: len(rows)], gradient

    partials, _, converged = space.descend(
        objective, start, orders, regression.n_obs, tolerance
    )
    return partials, fit(partials, np.arange(len(start))), converged


def first_order_deviance(regression, pairs):
    """Return the exact deviance of ARMA(1,1) errors for each (ar, ma) pair, with shape (series, pair).

    The initial state of such a model is a scalar, so without missing weeks the exact likelihood is the
    conditional one plus a rank-one correction, and pairs with the same ma share a single pass over the data.
    """
    if regression.has_gaps:
        coefficients = np.pad(pairs, ((0, 0), (0, 2)))[:, :, None]
        series_indices = np.arange(len(regression.length))[:, None].repeat(
            len(pairs), axis=1
        )
        return np.array(
            [
                regression.exact_fit(coefficients, rows).deviance
                for rows in series_indices
            ]
        )
    compute_innovations = make_conditional_filter(
        ModelSpace(1, 1, np.ones(4)), regression.columns, regression.length
    )
    deviance = np.empty((len(pairs), len(regression.length)))
    for ma in np.unique(pairs[:, 1]):
        pair_mask = pairs[:, 1] == ma
        ar = pairs[pair_mask, 0, None, None, None]
        filtered = compute_innovations(np.array([[[0.0], [ma], [0.0], [0.0]]]))
        impulse_response = zero_tail(
            (-ma) ** np.arange(filtered.shape[-1])[None, None], regression.length
        ).mT
        gram = filtered @ filtered.mT
        projection = filtered @ impulse_response
        if ar.any():
            lagged = zero_tail(
                np.pad(filtered[..., :-1], ((0, 0), (0, 0), (1, 0))), regression.length
            )
            cross_products = filtered @ lagged.mT
            gram = (
                gram
                - ar * (cross_products + cross_products.mT)
                + ar**2 * (lagged @ lagged.mT)
            )
            projection = projection - ar * (lagged @ impulse_response)
        initial_variance = (ar + ma) ** 2 / (1.0 - ar**2)
        determinant = 1.0 + initial_variance * (impulse_response.mT @ impulse_response)
        gram = gram - initial_variance / determinant * projection * projection.mT
        deviance[pair_mask] = regression.generalized_fit(gram)[2] + np.log(
            determinant[..., 0, 0]
        )
    return deviance.T
