"""Matrix-free operations on the Toeplitz covariance matrices of stationary series."""

import numpy as np
from numpy.fft import irfft, rfft

from panelcast.kernels.polynomials import seasonal_product, min_root_modulus

# Relative jitter added to the variance so that rounding errors cannot make a matrix indefinite.
NUGGET = 1e-14


def fft_size(min_length):
    """Return the smallest power of two that is at least `min_length`, with a minimum of 128."""
    return 1 << max(int(min_length) - 1, 127).bit_length()


def autocovariance(model, period, n_lags):
    """Return the first `n_lags` autocovariances of stationary seasonal ARMA models with unit innovation variance.

    Computed as the inverse FFT of the spectral density, with an FFT size large enough for each model's
    autocovariances to decay.
    """
    ar = seasonal_product(-model.ar, -model.sar, period)
    ma = seasonal_product(model.ma, model.sma, period)
    decay_lags = 32.0 / np.log(min_root_modulus(-model.ar, -model.sar, period))
    fft_sizes = np.array(
        [
            fft_size(n_lags + ar.shape[1] + ma.shape[1] + decay_lag)
            for decay_lag in decay_lags
        ]
    )
    covariances = np.empty((len(fft_sizes), n_lags))
    for n_fft in np.unique(fft_sizes):
        row_mask = fft_sizes == n_fft
        covariances[row_mask] = irfft(
            np.abs(rfft(ma[row_mask], n_fft) / rfft(ar[row_mask], n_fft)) ** 2
        )[:, :n_lags]
    return covariances


def durbin_levinson(covariances, n):
    """Return the prediction-error filter of order n - 1, its error variance and the log determinant."""
    acov = covariances[:, : n.max()].T.copy()
    predictor = np.zeros_like(acov)
    variances = acov * (1.0 + NUGGET)
    predictor[0] = 1.0
    valid_mask = 1.0 * (np.arange(len(acov))[:, None] < n)
    for t in range(1, len(acov)):
        residual_cov = (
            np.einsum("ij,ij->j", predictor[:t], acov[t:0:-1]) * valid_mask[t]
        )
        pacf = residual_cov / variances[t - 1]
        predictor[1 : t + 1] -= np.einsum("ij,j->ij", predictor[t - 1 :: -1], pacf)
        variances[t] = variances[t - 1] - pacf * residual_cov
    return (
        predictor.T.copy(),
        variances[-1],
        (np.log(variances) * valid_mask).sum(axis=0),
    )


class ToeplitzCovariance:
    """A batch of n x n Toeplitz autocovariance matrices, inverted with the Gohberg-Semencul formula."""

    def __init__(self, covariances, n):
        self.n = n
        self.predictor, self.variance, self.log_determinant = durbin_levinson(
            covariances, n
        )

    def solve(self, rhs):
        """Solve the linear systems for right-hand sides `rhs` of shape (series, column, time)."""
        width = rhs.shape[-1]
        n_fft = fft_size(2 * width)
        valid_mask = 1.0 * (np.arange(n_fft) < self.n[:, None, None])
        predictor_fft = rfft(self.predictor, n_fft)[:, None]
        shifted_fft = (predictor_fft - 1.0) * np.exp(
            2j * np.pi * np.arange(n_fft // 2 + 1) / n_fft
        )
        rhs_fft = rfft(rhs, n_fft)
        filtered_fft = rfft(irfft(predictor_fft * rhs_fft) * valid_mask)
        correction_fft = rfft(irfft(shifted_fft * rhs_fft.conj()) * valid_mask)
        solution = irfft(
            predictor_fft.conj() * filtered_fft - shifted_fft * correction_fft.conj()
        )
        return solution[..., :width] * (
            valid_mask[..., :width] / self.variance[:, None, None]
        )

    def inverse_diagonal_sums(self, n_fft):
        """Return the sum of each diagonal of the inverse matrices, starting with the main diagonal."""
        weights = self.n[:, None] - np.arange(self.predictor.shape[1])
        predictor_fft = rfft(self.predictor, n_fft)
        weighted_fft = rfft(self.predictor * weights, n_fft)
        spectrum = (
            predictor_fft.conj()
            * (2.0 * weighted_fft - self.n[:, None] * predictor_fft)
        ).real
        return irfft(spectrum) / self.variance[:, None]
