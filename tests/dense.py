"""Slow reference implementations of the model computations, using dense matrices and plain loops."""

from datetime import timedelta

import numpy as np

PERIOD = 52


def find_independent_columns(design: np.ndarray) -> list[int]:
    """Return the indices of the columns that are linearly independent of the preceding ones."""
    scaled = design / np.maximum(np.linalg.norm(design, axis=0), 1e-300)
    independent_cols = []
    for j in range(design.shape[1]):
        if np.linalg.matrix_rank(scaled[:, [*independent_cols, j]], tol=1e-10) > len(
            independent_cols
        ):
            independent_cols.append(j)
    return independent_cols


def least_squares(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the OLS coefficients, with 0 for any column that is collinear with the preceding ones."""
    independent_cols = find_independent_columns(design)
    coefficients = np.zeros(design.shape[1])
    coefficients[independent_cols] = np.linalg.lstsq(
        design[:, independent_cols], y, rcond=1e-15
    )[0]
    return coefficients


def residuals(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    return y - design @ least_squares(design, y)


def build_lag_polynomial(nonseasonal, seasonal, sign: int) -> np.ndarray:
    seasonal_by_lag = np.zeros(PERIOD * len(seasonal))
    seasonal_by_lag[PERIOD - 1 :: PERIOD] = seasonal
    return np.convolve(
        np.r_[1, sign * np.array(nonseasonal)], np.r_[1, sign * seasonal_by_lag]
    )


def build_arma_polynomials(model: dict) -> tuple[np.ndarray, np.ndarray]:
    ar, ma, sar, sma = (model.get(name, []) for name in ("ar", "ma", "sar", "sma"))
    return build_lag_polynomial(ar, sar, -1), build_lag_polynomial(ma, sma, 1)


def build_differencing_polynomial(d: int, sd: int) -> np.ndarray:
    return np.convolve(
        np.atleast_1d(np.poly([1] * d)), build_lag_polynomial([], [1] * sd, -1)
    )


def smallest_root(coefficients: np.ndarray) -> float:
    return np.abs(np.roots(coefficients[::-1])).min(initial=np.inf)


def difference(values: np.ndarray, d: int, sd: int) -> np.ndarray:
    return np.diff(values[PERIOD:] - values[:-PERIOD] if sd else values, d, axis=0)


def impulse_response(ar: np.ndarray, ma: np.ndarray, n_steps: int) -> np.ndarray:
    psi = np.r_[ma, np.zeros(n_steps)][:n_steps]
    for t in range(n_steps):
        psi[t] -= sum(ar[lag] * psi[t - lag] for lag in np.flatnonzero(ar[: t + 1])[1:])
    return psi


def build_covariance_matrix(model: dict, n: int) -> np.ndarray:
    """Return the covariance matrix for unit-variance innovations, from the extended Yule-Walker equations."""
    ar, ma = build_arma_polynomials(model)
    size = max(n, len(ar), len(ma))
    psi = impulse_response(ar, ma, len(ma))
    lhs = np.zeros((size, size))
    for lag in np.flatnonzero(ar):
        lhs[np.arange(size), np.abs(np.arange(size) - lag)] += ar[lag]
    rhs = np.r_[
        [ma[k:] @ psi[: len(ma) - k] for k in range(len(ma))], np.zeros(size - len(ma))
    ]
    return np.linalg.solve(lhs, rhs)[
        np.abs(np.subtract.outer(np.arange(n), np.arange(n)))
    ]


def loglik(
    errors: np.ndarray, cov: np.ndarray, sigma2: float | None = None
) -> tuple[float, float]:
    """Return the Gaussian log-likelihood and the innovation variance, which defaults to its MLE."""
    rss = errors @ np.linalg.solve(cov, errors)
    n = len(errors)
    sigma2 = sigma2 or rss / n
    return (
        -(n * np.log(2 * np.pi * sigma2) + np.linalg.slogdet(cov)[1] + rss / sigma2)
        / 2,
        sigma2,
    )


def compute_gls_loglik(design: np.ndarray, y: np.ndarray, cov: np.ndarray) -> float:
    """Return the log-likelihood at the generalised least-squares fit."""
    whitened = np.linalg.solve(np.linalg.cholesky(cov), np.column_stack([design, y]))
    return loglik(y - design @ least_squares(whitened[:, :-1], whitened[:, -1]), cov)[0]


def aicc(log_likelihood: float, k: int, n: int) -> float:
    return -2 * log_likelihood + 2 * k + 2 * k * (k + 1) / (n - k - 1)


def build_future_calendar(last_date, horizon: int) -> tuple[list, np.ndarray]:
    """Return the forecast dates and their regressors, with the noise regressor set to its mean."""
    dates = [last_date + timedelta(weeks=step) for step in range(1, horizon + 1)]
    return dates, np.array([[day.day, day.month, day.year, 0.5] for day in dates])


def marginalize_missing_weeks(
    model: dict, errors: np.ndarray, is_missing: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the marginal log-likelihood and the errors, with missing values imputed by their conditional mean."""
    d = model["d"]
    sd = model["sd"]
    errors = np.where(is_missing, 0.0, errors)
    diffs = difference(errors, d, sd) - (model["constant"] or 0.0)
    chol = np.linalg.cholesky(build_covariance_matrix(model, len(diffs)))
    whitened, dummies = (
        np.linalg.solve(chol, rhs)
        for rhs in (diffs, difference(np.diag(1.0 * is_missing), d, sd))
    )
    dummies = dummies[:, is_missing]
    errors[is_missing] = -np.linalg.lstsq(dummies, whitened)[0]
    n = len(diffs) - is_missing.sum()
    rss = np.sum((whitened + dummies @ errors[is_missing]) ** 2)
    log_det = (
        2 * np.log(np.diag(chol)).sum() + np.linalg.slogdet(dummies.T @ dummies)[1]
    )
    return -(n * (np.log(2 * np.pi * rss / n) + 1) + log_det) / 2, errors


def forecast_errors(model: dict, errors: np.ndarray, horizon: int) -> np.ndarray:
    """Return the conditional mean of the next `horizon` regression errors."""
    constant = model["constant"] or 0.0
    diff_poly = build_differencing_polynomial(model["d"], model["sd"])
    diffs = difference(errors, model["d"], model["sd"]) - constant
    cov = build_covariance_matrix(model, len(diffs) + horizon)
    n = len(diffs)
    extended = list(errors)
    for diff in cov[n:, :n] @ np.linalg.solve(cov[:n, :n], diffs) + constant:
        extended.append(
            diff
            - sum(diff_poly[lag] * extended[-lag] for lag in range(1, len(diff_poly)))
        )
    return np.array(extended[-horizon:])
