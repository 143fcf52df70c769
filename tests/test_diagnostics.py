"""Check per-series statistics against NumPy reference implementations."""

import numpy as np
import pytest
from pytest import approx

from panelcast.layout import STORE_LAYOUT, Layout
from panelcast.operators.correlation import chi_squared_quantile
from panelcast.operators.regression import compute_fitted_values
from panelcast.operators.seasonality import decompose
from panelcast.operators.stl import stl
from panelcast.plans.diagnostics import structure
from panelcast.plans.models.fits import ar_order_by_aicc
from panelcast.sources.tables import SCHEMAS, read_table
from tests import dense
from tests.awkward import arma, make_panel_rows
from tests.support import (
    assert_same_rows,
    column_to_array,
    group_rows,
    collect_rows,
    load_store_series,
)


def test_regression_coefficients(spark, data_dir):
    results = {
        (r["store_number"], r["term"]): r
        for r in collect_rows(structure.regression_coefficients(spark, data_dir))
    }
    series = load_store_series(data_dir)
    assert len(results) == 5 * len(series)
    for store, s in series.items():
        independent_cols = dense.find_independent_columns(s.design)
        estimates = dense.least_squares(s.design, s.y)
        rss = np.sum(dense.residuals(s.design, s.y) ** 2)
        dof = len(s.y) - len(independent_cols)
        variance_factors = dict(
            zip(
                independent_cols,
                np.sum(np.linalg.pinv(s.design[:, independent_cols]) ** 2, axis=1),
            )
        )
        tolerance = {"rel": 1e-7, "abs": 1e-8 * np.abs(s.y).max()}
        for j, term in enumerate(
            ["intercept", "day", "month", "year", "random_number"]
        ):
            row = results[store, term]
            assert row["estimate"] == (
                approx(estimates[j], **tolerance) if j in independent_cols else None
            )
            has_std_error = j in independent_cols and dof > 0
            assert row["std_error"] == (
                approx(np.sqrt(rss / dof * variance_factors[j]), **tolerance)
                if has_std_error
                else None
            )
            if np.ptp(s.y) == 0 and j in independent_cols:
                assert (row["estimate"], row["std_error"] or 0) == (
                    s.y[0] if j == 0 else 0,
                    0,
                )


def test_regression_residuals(spark, data_dir):
    results = group_rows(
        collect_rows(structure.regression_residuals(spark, data_dir)), "store_number"
    )
    for store, s in load_store_series(data_dir).items():
        residual = column_to_array(results[store], "residual")
        assert residual == approx(
            dense.residuals(s.design, s.y), abs=1e-9 * np.abs(s.y).max()
        )
        assert residual + column_to_array(results[store], "fitted") == approx(
            s.y, abs=1e-9
        )
        assert np.ptp(s.y) > 0 or not residual.any()


def test_filtering_on_residuals_keeps_query_plan_small(spark, awkward_dir, capsys):
    compute_fitted_values(
        read_table(spark, awkward_dir, "store_weeks"), STORE_LAYOUT
    ).filter("residual > 0").explain()
    assert len(capsys.readouterr().out) < 50_000


def kpss(values):
    if len(values) == 0 or np.ptp(values) <= 0.001:
        return 0.0
    e = values - values.mean()
    lags = int(3 * np.sqrt(len(values)) / 13)
    long_run_variance = e @ e + 2 * sum(
        (1 - j / (lags + 1)) * (e[j:] @ e[:-j]) for j in range(1, lags + 1)
    )
    return np.sum(np.cumsum(e) ** 2) / len(e) / long_run_variance


def test_differencing_orders(spark, data_dir):
    expected = []
    for store, s in load_store_series(data_dir).items():
        residuals, strength = dense.residuals(s.design, s.y), None
        if len(residuals) > 156:
            detrended = residuals[26:-26] - np.convolve(
                residuals, np.r_[0.5, np.ones(51), 0.5] / 52, "valid"
            )
            seasonal_means = np.array(
                [detrended[t % 52 :: 52].mean() for t in range(len(detrended))]
            )
            strength = (
                float(1 - np.var(detrended - seasonal_means) / np.var(detrended))
                if np.ptp(detrended) > 0.001
                else None
            )
        sd = int((strength or 0) > 0.64)
        d = next(
            (d for d in (0, 1) if kpss(dense.difference(residuals, d, sd)) <= 0.463), 2
        )
        expected.append({"store_number": store, "strength": strength, "sd": sd, "d": d})
    assert {row["sd"] for row in expected} == {0, 1}
    assert_same_rows(
        collect_rows(structure.differencing_orders(spark, data_dir)), expected
    )


def acf(values, lags):
    e = values - values.mean()
    return np.array([e[lag:] @ e[: len(e) - lag] for lag in range(lags + 1)]) / (e @ e)


def test_autocorrelations(spark, data_dir):
    expected = []
    for store, s in load_store_series(data_dir).items():
        if np.ptp(s.y) > 0:
            rho = acf(s.y, min(52, len(s.y) - 1))
            for lag in range(1, len(rho)):
                toeplitz = rho[
                    np.abs(np.subtract.outer(np.arange(lag), np.arange(lag)))
                ]
                pacf = np.linalg.solve(toeplitz, rho[1 : lag + 1])[-1]
                expected.append(
                    {"store_number": store, "lag": lag, "acf": rho[lag], "pacf": pacf}
                )
    assert_same_rows(
        collect_rows(structure.autocorrelations(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "freedom, point",
    [(1, 3.841459), (4, 9.487729), (5, 11.070498), (50, 67.504807), (100, 124.342113)],
)
def test_chi_squared_quantile_matches_known_critical_values(freedom, point):
    assert chi_squared_quantile(0.95, freedom) == approx(point, abs=1e-6)


def test_ljung_box(spark, data_dir):
    expected = []
    for store, s in load_store_series(data_dir).items():
        residuals = dense.residuals(s.design, s.y)
        n = len(s.y)
        if n >= 20 and np.abs(residuals).max() > 0.001:
            lags = min(104, n // 5)
            q_stat = float(
                n
                * (n + 2)
                * np.sum(acf(residuals, lags)[1:] ** 2 / (n - np.arange(1, lags + 1)))
            )
            is_autocorrelated = q_stat > chi_squared_quantile(0.95, lags)
            expected.append(
                {
                    "store_number": store,
                    "lags": lags,
                    "q_stat": q_stat,
                    "autocorrelated": is_autocorrelated,
                }
            )
    assert_same_rows(
        collect_rows(structure.residual_ljung_box(spark, data_dir)), expected
    )


def test_noise_regressor_effect(spark, data_dir):
    expected = []
    for store, s in load_store_series(data_dir).items():
        if len(s.y) >= 10 and np.ptp(s.y) > 0:
            r2_without, r2_with = (
                1 - np.var(dense.residuals(s.design[:, :k], s.y)) / np.var(s.y)
                for k in (4, 5)
            )
            counts = np.unique(s.x[:, 3], return_counts=True)[1]
            expected.append(
                {
                    "store_number": store,
                    "shared_weeks": int(counts[counts > 1].sum()),
                    "r2_without": r2_without,
                    "r2_with": r2_with,
                    "suspect": bool(
                        (r2_with - r2_without) * (len(s.y) - 5)
                        > max(3.84 * (1 - r2_with), 1e-6)
                    ),
                }
            )
    assert any(row["suspect"] for row in expected)
    assert_same_rows(
        collect_rows(structure.noise_regressor_effect(spark, data_dir)), expected
    )


def test_ar_orders(spark, data_dir):
    expected = []
    for store, s in load_store_series(data_dir).items():
        if (n_obs := len(s.y) - 5) < 15:
            continue
        y = s.y - s.y.mean()
        design = np.column_stack(
            [
                np.full(n_obs, np.abs(y).max() + 1),
                *(y[5 - lag : -lag] for lag in range(1, 6)),
            ]
        )
        rss = np.array(
            [np.sum(dense.residuals(design[:, : p + 1], y[5:]) ** 2) for p in range(6)]
        )
        if rss.min() >= 1e-4:
            aicc = dense.aicc(
                -n_obs * (np.log(2 * np.pi * rss / n_obs) + 1) / 2,
                np.arange(6) + 2,
                n_obs,
            )
            expected += [
                {
                    "store_number": store,
                    "p": p,
                    "rss": rss[p],
                    "aicc": aicc[p],
                    "chosen": bool(p == aicc.argmin()),
                }
                for p in range(6)
            ]
    assert_same_rows(
        collect_rows(ar_order_by_aicc(spark, data_dir)), expected, rel=1e-8
    )


def test_decompose_recovers_seasonality_with_odd_period(spark):
    seasonal = np.array([4, -1, 0, -5, 2])
    panel_df = spark.createDataFrame(
        make_panel_rows(1, 100 + 3 * np.arange(20) + np.tile(seasonal, 4)),
        SCHEMAS["store_weeks"],
    )
    rows = group_rows(
        collect_rows(
            decompose(
                panel_df, Layout(STORE_LAYOUT.keys, STORE_LAYOUT.target, period=5)
            )
        ),
        "store_number",
    )[1]
    assert column_to_array(rows, "seasonal") == approx(np.tile(seasonal, 4), abs=1e-9)
    assert column_to_array(rows, "trend")[2:-2] == approx(100 + 3 * np.arange(2, 18))


def reference_loess(values, window, degree, position):
    distance = np.abs(np.arange(len(values)) - position)
    bandwidth = (
        np.sort(distance)[min(window, len(values)) - 1]
        + max(window - len(values), 0) // 2
    )
    weights = np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3
    return np.polyfit(
        np.arange(len(values)) - position,
        values,
        min(degree, len(values) - 1),
        w=np.sqrt(weights),
    )[-1]


def reference_stl(y):
    n, trend, seasonal = len(y), np.zeros(len(y)), np.zeros(len(y))
    for _ in range(2):
        if n > 104:
            cycle_subseries = np.array(
                [
                    reference_loess((y - trend)[t % 52 :: 52], 11, 0, t // 52)
                    for t in range(-52, n + 52)
                ]
            )
            low_pass = cycle_subseries
            for width in (52, 52, 3):
                low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
            seasonal = cycle_subseries[52:-52] - [
                reference_loess(low_pass, 53, 1, t) for t in range(n)
            ]
        trend = np.array([reference_loess(y - seasonal, 91, 1, t) for t in range(n)])
    return trend, seasonal


def test_stl_matches_pointwise_loess(spark, awkward_dir):
    results = group_rows(
        collect_rows(structure.stl_decomposition(spark, awkward_dir)), "store_number"
    )
    for store, s in load_store_series(awkward_dir).items():
        trend, seasonal = reference_stl(s.y)
        for component, expected in {
            "trend": trend,
            "seasonal": seasonal,
            "remainder": s.y - trend - seasonal,
        }.items():
            assert column_to_array(results[store], component) == approx(
                expected, abs=1e-9 * np.abs(s.y).max()
            )


def test_stl_tracks_increasing_seasonal_amplitude(spark):
    t = np.arange(520)
    seasonal = (20 + t / 5) * np.sin(2 * np.pi * t / 52)
    panel_df = spark.createDataFrame(
        make_panel_rows(1, 1000 + t + seasonal + arma(520)), SCHEMAS["store_weeks"]
    )
    stl_rows, classical_rows = (
        group_rows(collect_rows(method(panel_df, STORE_LAYOUT)), "store_number")[1]
        for method in (stl, decompose)
    )
    assert np.std(column_to_array(stl_rows, "seasonal") - seasonal) < 0.8 * np.std(
        column_to_array(classical_rows, "seasonal") - seasonal
    )
