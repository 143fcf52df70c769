"""Polynomials in the lag operator B, one per row, lowest power first."""

import numpy as np


def lag_polynomial(coefficients, spacing=1):
    """Return 1 + c1*B^spacing + c2*B^(2*spacing) + ..."""
    n_rows, order = coefficients.shape
    polynomial = np.zeros((n_rows, order * spacing + 1))
    polynomial[:, 0] = 1.0
    polynomial[:, spacing::spacing] = coefficients
    return polynomial


def multiply(polynomial, values):
    """Return the full convolution of a polynomial with a series or another polynomial."""
    width = values.shape[1]
    product = np.zeros((len(values), width + polynomial.shape[1] - 1))
    for lag in np.flatnonzero(polynomial.any(axis=0)):
        product[:, lag : lag + width] += polynomial[:, lag, None] * values
    return product


def divide(values, polynomial):
    """Invert `multiply` using a recursive filter with zero initial conditions. The polynomial may be unstable."""
    degree = polynomial.shape[1] - 1
    weights = polynomial[:, :0:-1].copy()
    quotient = np.pad(values, ((0, 0), (degree, 0)))
    for t in range(values.shape[1]):
        quotient[:, degree + t] -= np.vecdot(weights, quotient[:, t : degree + t])
    return quotient[:, degree:]


def seasonal_product(nonseasonal, seasonal, period):
    """Return (1 + sum(nonseasonal[i]*B^i)) * (1 + sum(seasonal[j]*B^(period*j)))."""
    return multiply(lag_polynomial(seasonal, period), lag_polynomial(nonseasonal))


def with_unit_roots(polynomial, d, sd, period):
    """Multiply by (1 - B)^d (1 - B^period)^sd, using per-row differencing orders."""
    for lag, orders in ((1, d), (period, sd)):
        for i in range(orders.max(initial=0)):
            polynomial = multiply(
                lag_polynomial(-1.0 * (orders > i)[:, None], lag), polynomial
            )
    return polynomial


def difference(values, n, d, sd, period):
    """Apply differencing with per-row orders. Returns the left-aligned differenced series and their lengths."""
    values = values.copy()
    for lag, orders in ((1, d), (period, sd)):
        for i in range(orders.max(initial=0)):
            row_mask = orders > i
            values[row_mask, ..., :-lag] = (
                values[row_mask, ..., lag:] - values[row_mask, ..., :-lag]
            )
    lengths = n - d - sd * period
    return zero_tail(values, lengths), lengths


def zero_tail(values, n):
    """Set all values after the first `n` time steps of each row to zero."""
    return np.where(
        np.arange(values.shape[-1]) < n.reshape(-1, *[1] * (values.ndim - 1)),
        values,
        0.0,
    )


def slice_steps(values, start, count):
    """Return `count` time steps from each row's `start` offset, zero-padded past the end."""
    padded = np.pad(values, ((0, 0), (0, count)))
    return np.take_along_axis(
        padded, np.reshape(start, (-1, 1)) + np.arange(count), axis=1
    )


def extend(values, n, polynomial, target):
    """Return the continuation of each row's `n` values that yields `target` when filtered by `polynomial`."""
    return divide(
        target - slice_steps(multiply(polynomial, values), n, target.shape[1]),
        polynomial,
    )


def min_root_modulus(nonseasonal, seasonal, period):
    """Return the minimum root modulus of `seasonal_product`, or infinity if it has no roots."""

    def max_inverse_root_modulus(coefficients):
        n_rows, order = coefficients.shape
        companion = np.tile(np.eye(order, k=-1), (n_rows, 1, 1))
        companion[:, :1, :] = -coefficients[:, None, :]
        return np.abs(np.linalg.eigvals(companion)).max(axis=1, initial=0.0)

    with np.errstate(divide="ignore"):
        return 1.0 / np.maximum(
            max_inverse_root_modulus(nonseasonal),
            max_inverse_root_modulus(seasonal) ** (1.0 / period),
        )
