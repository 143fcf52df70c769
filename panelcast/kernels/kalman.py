"""Kalman filter and smoother for seasonal ARIMA errors with missing weeks, at a cost linear in the series length.

The state holds the next few values of the process in a ring buffer. It is longer than the MA order, so the
innovations introduced at each step are independent of all past observations. Integrated processes start from zero;
the caller models their unknown initial values as regression terms (de Jong, 1991).

A model has the arrays `ar`, `ma`, `sar` and `sma`, in the standard sign convention, and the orders `d` and `sd`.
"""

from types import SimpleNamespace

import numpy as np

from panelcast.kernels.polynomials import (
    divide,
    multiply,
    seasonal_product,
    slice_steps,
    with_unit_roots,
)
from panelcast.kernels.toeplitz import autocovariance

# Maximum number of array elements held in memory per pass.
MAX_CELLS_PER_PASS = 2_000_000


def gram_matrices(model, period, columns, observed, series_indices):
    """Return C^T * inv(Sigma) * C and log det(Sigma) over the observed weeks, for each model.

    C holds the columns of the model's series, selected by `series_indices`.
    """
    n_columns = columns.shape[1]
    grams = np.zeros((len(series_indices), n_columns, n_columns))
    log_determinants = np.zeros(len(series_indices))
    for rows, state_space in _group_by_state_size(model, period, columns.shape[1:]):
        batch, mask = columns[series_indices[rows]], observed[series_indices[rows]]
        nonzero = np.flatnonzero(batch.any(axis=(0, 2)))
        steps = [
            (cov[:, slot].copy(), innovation)
            for slot, cov, innovation in state_space.filter(batch[:, nonzero], mask)
        ]
        variances, innovations = (np.stack(arrays, axis=-1) for arrays in zip(*steps))
        grams[np.ix_(rows, nonzero, nonzero)] = (
            innovations * (mask / variances)[:, None]
        ) @ innovations.mT
        log_determinants[rows] = np.log(np.where(mask, variances, 1.0)).sum(axis=1)
    return grams, log_determinants


def smooth(model, period, values, observed):
    """Return the conditional mean of zero-mean processes at every week, given the `observed` weeks."""
    smoothed = np.empty_like(values)
    for rows, state_space in _group_by_state_size(
        model, period, (period, values.shape[1])
    ):
        smoothed[rows] = state_space.smooth(values[rows], observed[rows])
    return smoothed


def _group_by_state_size(model, period, shape):
    """Yield batches of models with similar state sizes, so non-seasonal models avoid the cost of a seasonal state."""

    def degree(coefficients):
        return ((coefficients != 0) * np.arange(1, coefficients.shape[1] + 1)).max(
            axis=1, initial=0
        )

    ar_degree = degree(model.ar) + model.d + period * (degree(model.sar) + model.sd)
    state_sizes = np.maximum(
        ar_degree, degree(model.ma) + period * degree(model.sma) + 1
    )
    buckets = 2 * (state_sizes // period) + (model.sd > 0)
    for bucket in np.unique(buckets):
        bucket_rows = np.flatnonzero(buckets == bucket)
        size = state_sizes[bucket_rows].max()
        batch_size = max(
            MAX_CELLS_PER_PASS // (size * size + shape[0] * (size + shape[1])), 1
        )
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            params = {
                name: getattr(model, name)[rows]
                for name in ("ar", "ma", "sar", "sma", "d", "sd")
            }
            yield rows, _StateSpaceModel(SimpleNamespace(**params), period, size)


class _StateSpaceModel:
    def __init__(self, model, period, size):
        ones = np.ones((len(model.d), 1))
        differencing_poly = with_unit_roots(ones, model.d, model.sd, period)
        ar = slice_steps(
            multiply(
                differencing_poly, seasonal_product(-model.ar, -model.sar, period)
            ),
            0,
            size + 1,
        )
        ma = slice_steps(seasonal_product(model.ma, model.sma, period), 0, size + 1)
        impulse_response = divide(ma, ar)
        # Covariance between the incoming MA term and each state element.
        ma_cov = np.column_stack(
            [
                np.vecdot(ma[:, size - j :], impulse_response[:, : j + 1])
                for j in range(size)
            ]
        )
        self.size, self.noise = size, np.vecdot(ma, ma)
        self.rings = np.tile(np.stack([-ar[:, :0:-1], ma_cov]), 2)

        lags = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
        integration_matrix = np.tril(
            divide(slice_steps(ones, 0, size), differencing_poly)[:, lags]
        )
        self.first_covariance = (
            integration_matrix
            @ autocovariance(model, period, size)[:, lags]
            @ integration_matrix.mT
        )

    def turned_to(self, slot):
        """Return the AR weights and MA covariances, rotated for a ring buffer whose oldest value is at `slot`."""
        return self.rings[:, :, self.size - slot : 2 * self.size - slot]

    def filter(self, columns, observed):
        """Yield each week's buffer slot, its covariance with the state, and each column's innovation."""
        size = self.size
        # The covariances and the columns' state means follow the same updates, so they share one array.
        state = np.pad(self.first_covariance, ((0, 0), (0, 0), (0, columns.shape[1])))
        for week, any_observed in enumerate(observed.any(axis=0)):
            slot = week % size
            cov = state[:, slot, :size].copy()
            innovation = columns[:, :, week] - state[:, slot, size:]
            yield slot, cov, innovation
            if any_observed:
                gain = cov * (observed[:, week] / cov[:, slot])[:, None]
                state -= (
                    gain[:, :, None]
                    * np.concatenate([cov, -innovation], axis=1)[:, None]
                )
            ar_weights, ma_cov = self.turned_to(slot)
            new_row = np.vecmat(ar_weights, state)
            new_row[:, :size] += ma_cov
            new_row[:, slot] = (
                np.vecdot(ar_weights, new_row[:, :size] + ma_cov) + self.noise
            )
            state[:, slot], state[:, :, slot] = new_row, new_row[:, :size]

    def smooth(self, values, observed):
        """Run a backward smoothing pass that corrects each week's prediction using later observations."""
        smoothed = values.copy()
        cumulant = np.zeros((len(values), self.size))
        for week, (slot, cov, innovation) in reversed(
            list(enumerate(self.filter(values[:, None], observed)))
        ):
            slot_cumulant, cumulant[:, slot] = cumulant[:, slot, None].copy(), 0.0
            cumulant += self.turned_to(slot)[0] * slot_cumulant
            cumulant[:, slot] += (
                observed[:, week]
                * (innovation[:, 0] - np.vecdot(cov, cumulant))
                / cov[:, slot]
            )
            smoothed[:, week] += np.vecdot(cov, cumulant) - innovation[:, 0]
        return smoothed
