"""Regression design matrices, orthonormalized for numerical stability with nearly collinear calendar terms."""

from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from panelcast.kernels import kalman
from panelcast.kernels.polynomials import difference, zero_tail

# A column is linearly dependent if less than this fraction of its norm remains after projecting out earlier columns.
LINEAR_DEPENDENCE_TOLERANCE = 1e-9
# Residuals below EXACT_FIT times the series norm are rounding error. Such a fit is assigned a residual norm of
# NOISE_FLOOR times the series norm instead, so that its likelihood stays finite.
EXACT_FIT, NOISE_FLOOR = 1e-12, 1e-8
# AICc needs two more observations than parameters, and the variance and the constant add two parameters.
RESERVED_OBSERVATIONS = 4


def orthonormalize(columns, norms=None):
    """Run Gram-Schmidt over `columns` (series, column, time) in order.

    Returns the basis and the matrix that maps the columns onto it. A column that is linearly dependent
    on earlier ones is zeroed in both.
    """
    n_series, n_columns, width = columns.shape
    norms = np.linalg.norm(columns, axis=2) if norms is None else norms
    augmented = np.concatenate(
        [columns, np.tile(np.eye(n_columns), (n_series, 1, 1))], axis=2
    )
    basis = augmented[:, :, :width]
    for j in range(n_columns):
        for _ in range(2):
            augmented[:, j] -= np.vecmat(
                np.matvec(basis[:, :j], basis[:, j]), augmented[:, :j]
            )
        resid_norm = np.linalg.norm(basis[:, j], axis=1)
        augmented[:, j] /= np.where(
            resid_norm > LINEAR_DEPENDENCE_TOLERANCE * norms[:, j], resid_norm, np.inf
        )[:, None]
    return basis, augmented[:, :, width:]


def regressors(block):
    """Return `block.x` with shape (series, regressor, time), even if there are no regressors."""
    return block.x.reshape(*block.x.shape[:2], block.y.shape[1])


def observed_week_mask(block):
    """Return a (series, time) mask of observed weeks; `block.gaps` holds the 1-based indices of missing weeks."""
    observed = np.arange(block.y.shape[1] + 1) <= block.n[:, None]
    np.put_along_axis(observed, block.gaps, False, axis=1)
    return observed[:, 1:]


def integration_terms(d, sd, period, width):
    """Return columns spanning the differencing operator's null space, and the drift term that differences to 1."""
    time, degree = np.arange(width), d + sd
    powers = np.ones((degree.max() + 1, width))
    for k in range(1, len(powers)):
        powers[k] = powers[k - 1] * (time - k + 1) / k
    seasonal_dummies = time % period == np.arange(1, period)[:, None]
    trends = powers[:-1] * (np.arange(degree.max()) < degree[:, None])[:, :, None]
    seasonal_terms = [
        powers[k] * seasonal_dummies * (k < sd)[:, None, None] for k in range(sd.max())
    ]
    return (
        np.concatenate([trends, *seasonal_terms], axis=1),
        powers[degree] / (period**sd)[:, None],
    )


class RegressionFit(NamedTuple):
    """The weights that combine a regression's columns into errors, the residual sum of squares, and the deviance.

    The deviance is -2 * loglik at the optimal innovation variance, excluding the error model's log determinant.
    """

    weights: np.ndarray
    rss: np.ndarray
    deviance: np.ndarray


class Regression:
    """A regression on `n_free` initial values (which are integrated out), a constant and the regressors.

    `columns` holds the orthonormal design followed by the OLS residuals; the methods take Gram matrices of
    those columns under a given error model. `length` is the length of the differenced series.
    """

    def __init__(self, columns, norms, n_values, n_free):
        self.n_free = n_free
        basis, self.to_basis = orthonormalize(columns[:, :-1], norms[:, :-1])
        self.kept = basis.any(axis=2)
        self.n_obs = n_values - self.kept[:, :n_free].sum(axis=1)
        slope_mask = self.kept[:, n_free + 1 :]
        slope_mask &= (
            slope_mask.cumsum(axis=1) <= (self.n_obs - RESERVED_OBSERVATIONS)[:, None]
        )
        self.n_params = self.kept[:, n_free:].sum(axis=1) + 1
        basis = basis * self.kept[:, :, None]

        self.ordinary_fit = np.matvec(basis, columns[:, -1])
        residuals = columns[:, -1] - np.vecmat(self.ordinary_fit, basis)
        is_exact_fit = np.linalg.norm(residuals, axis=1) <= EXACT_FIT * norms[:, -1]
        self.least_rss = is_exact_fit * (NOISE_FLOOR * norms[:, -1]) ** 2
        self.columns = np.concatenate(
            [basis, (residuals * ~is_exact_fit[:, None])[:, None]], axis=1
        )

    def regularize(self, gram, rows=slice(None)):
        """Make a Gram matrix positive definite despite dropped terms and exact fits."""
        diagonal = np.column_stack([~self.kept[rows], self.least_rss[rows]])
        return gram + diagonal[:, :, None] * np.eye(gram.shape[-1])

    def generalized_fit(self, gram, rows=slice(None)):
        """Solve the generalized least squares (GLS) problem from its Gram matrix."""
        gram = self.regularize(gram, rows)
        weights = np.ones(gram.shape[:-1])
        weights[..., :-1] = -np.linalg.solve(gram[..., :-1, :-1], gram[..., :-1, -1:])[
            ..., 0
        ]
        rss = np.vecdot(weights, gram[..., -1])
        n_obs = self.n_obs[rows]
        return RegressionFit(
            weights, rss, n_obs * (np.log(2.0 * np.pi * rss / n_obs) + 1.0)
        )

    def coefficients(self, weights):
        """Convert `weights` to the constant and the slopes, in the regressors' original units."""
        params = np.vecmat(self.ordinary_fit - weights[:, :-1], self.to_basis)
        return params[:, self.n_free], params[:, self.n_free + 1 :]

    def aicc(self, deviance, n_arma, rows=slice(None)):
        """Return the AICc of models with `n_arma` extra coefficients, or infinity if there are too few observations."""
        n_params = self.n_params[rows] + n_arma
        dof = self.n_obs[rows] - n_params - 1
        return np.where(
            dof > 0,
            deviance + 2 * n_params * (1 + (n_params + 1) / np.maximum(dof, 1)),
            np.inf,
        )


class DifferencedRegression(Regression):
    """Regression for series without missing weeks, where differencing removes the initial values."""

    has_gaps = False

    def __init__(self, block, with_constant, period):
        ones = zero_tail(np.ones_like(block.y), block.n)
        levels = _independent_level_columns(block, ones)
        differenced, self.length = difference(
            levels, block.n, block.d, block.sd, period
        )
        differenced[:, 0] = zero_tail(ones, self.length * with_constant)
        super().__init__(
            differenced, np.linalg.norm(levels, axis=2), self.length, n_free=0
        )

    @property
    def residuals(self):
        """The differenced OLS residuals."""
        return self.columns[:, -1]


class GappedRegression(Regression):
    """Regression for series with missing weeks, fitted in levels because differencing across a gap is undefined.

    The model and likelihood are the same as in `DifferencedRegression`.
    """

    has_gaps = True

    def __init__(self, block, with_constant, period):
        self.block = block
        self.period = period
        self.known = observed_week_mask(block)
        self.length = block.n - block.d - period * block.sd
        init_terms, drift = integration_terms(
            block.d, block.sd, period, block.y.shape[1]
        )
        levels = _independent_level_columns(block, self.known)
        levels[:, 0] *= drift * np.reshape(with_constant, (-1, 1))
        levels = np.concatenate([init_terms * self.known[:, None], levels], axis=1)
        super().__init__(
            levels,
            np.linalg.norm(levels, axis=2),
            self.known.sum(axis=1),
            n_free=init_terms.shape[1],
        )
        # Parameterize the initial values by the leading weeks that differencing would drop.
        init_to_basis = orthonormalize(
            zero_tail(init_terms[..., : self.n_free], block.n - self.length)
        )[1]
        self.volume = _log_scale(init_to_basis) - _log_scale(
            self.to_basis[:, : self.n_free, : self.n_free]
        )

    def exact_fit(self, coefficients, rows):
        """Fit the series in `rows` under error models of shape (row, factor, lag), reporting the full deviance."""
        model = self._model(coefficients, rows)
        gram, log_determinant = kalman.gram_matrices(
            model, self.period, self.columns, self.known, rows
        )
        fit = self.generalized_fit(gram, rows)
        init_log_determinant = np.linalg.slogdet(
            self.regularize(gram, rows)[:, : self.n_free, : self.n_free]
        ).logabsdet
        deviance = (
            fit.deviance
            + log_determinant
            + init_log_determinant
            + 2.0 * self.volume[rows]
        )
        return fit._replace(deviance=np.where(np.isfinite(deviance), deviance, np.inf))

    def errors(self, coefficients):
        """Return the differenced errors under the given models, imputing missing weeks with their conditional means."""
        block = self.block
        all_rows = np.arange(len(self.length))
        constant, beta = self.coefficients(
            self.exact_fit(coefficients, all_rows).weights
        )
        levels = expected_errors(
            block, self._model(coefficients, all_rows), constant, beta, self.period
        )
        return zero_tail(
            difference(levels, block.n, block.d, block.sd, self.period)[0]
            - constant[:, None],
            self.length,
        )

    @property
    def residuals(self):
        """The result of `errors`, assuming the differenced errors are white noise."""
        return self.errors(np.zeros((len(self.length), 4, 1)))

    def _model(self, coefficients, rows):
        ar, ma, sar, sma = coefficients.swapaxes(0, 1)
        return SimpleNamespace(
            ar=ar, ma=ma, sar=sar, sma=sma, d=self.block.d[rows], sd=self.block.sd[rows]
        )


def build_regression(block, with_constant, period):
    """Return a `GappedRegression` if the block has missing weeks, otherwise a `DifferencedRegression`."""
    return (GappedRegression if block.gaps.size else DifferencedRegression)(
        block, with_constant, period
    )


def expected_errors(block, model, constant, beta, period, horizon=0):
    """Return the expected regression errors for all weeks plus `horizon` more, conditional on the observed weeks."""
    padding = ((0, 0), (0, horizon))
    observed = np.pad(observed_week_mask(block), padding)
    errors = np.pad(block.y - np.vecmat(beta, regressors(block)), padding)
    init_terms, drift = integration_terms(block.d, block.sd, period, observed.shape[1])
    init_terms = orthonormalize(init_terms * observed[:, None])[1] @ init_terms
    trend = constant[:, None] * drift
    trend += np.vecmat(np.matvec(init_terms, (errors - trend) * observed), init_terms)

    columns = np.concatenate([init_terms, (errors - trend)[:, None]], axis=1)
    gram, _ = kalman.gram_matrices(
        model, period, columns, observed, np.arange(len(observed))
    )
    regularizer = ~init_terms.any(axis=2, keepdims=True) * np.eye(init_terms.shape[1])
    trend += np.vecmat(
        np.linalg.solve(gram[:, :-1, :-1] + regularizer, gram[:, :-1, -1:])[..., 0],
        init_terms,
    )
    return trend + kalman.smooth(model, period, errors - trend, observed)


def _independent_level_columns(block, observed):
    """Stack the intercept, regressors and target over the observed weeks, zeroing linearly dependent regressors."""
    terms = (
        np.concatenate([np.ones_like(block.y)[:, None], regressors(block)], axis=1)
        * observed[:, None]
    )
    terms *= orthonormalize(terms)[0].any(axis=2, keepdims=True)
    return np.concatenate([terms, (block.y * observed)[:, None]], axis=1)


def _log_scale(to_basis):
    scales = to_basis.diagonal(axis1=1, axis2=2)
    return np.log(np.where(scales == 0, 1.0, scales)).sum(axis=1)
