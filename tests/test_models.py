"""Test fitted and fixed-parameter models against a dense Gaussian reference, and verify that fits are optimal."""

from functools import cache
from itertools import product

import numpy as np
import pytest
from pytest import approx

from panelcast.layout import PRODUCT_LAYOUT
from panelcast.operators.arima import Orders, fit_models, model_table
from panelcast.plans.forecasting import fixed
from panelcast.plans.models import fits
from panelcast.sources.tables import SCHEMAS
from tests import dense
from tests.awkward import arma, make_panel_rows, week
from tests.support import (
    REGRESSORS,
    assert_same_rows,
    column_to_array,
    group_rows,
    collect_rows,
    load_store_series,
    read_table_rows,
)

COEFFICIENT_GRID = np.arange(-9, 10) / 10


@cache
def whitener(ar: float, ma: float, n: int) -> np.ndarray:
    return np.linalg.inv(
        np.linalg.cholesky(dense.build_covariance_matrix({"ar": [ar], "ma": [ma]}, n))
    )


def first_order_loglik(design, y, ar, ma):
    """Return the ARMA(1, 1) profile log-likelihood. The cached matrix's leading block whitens any shorter series."""
    whitening_matrix = whitener(ar, ma, 300)[: len(y), : len(y)]
    rss = np.sum(dense.residuals(whitening_matrix @ design, whitening_matrix @ y) ** 2)
    return (
        -len(y) * (np.log(2 * np.pi * rss / len(y)) + 1) / 2
        + np.log(np.diag(whitening_matrix)).sum()
    )


def test_auto_arima_models_are_consistent_stable_and_competitive_on_aicc(
    spark, data_dir
):
    models = collect_rows(fits.auto_arima_models(spark, data_dir))
    series_by_store = load_store_series(data_dir)
    assert len(models) == len(series_by_store)
    for model in models:
        series = series_by_store[model["store_number"]]
        assert model["status"] == (
            "constant"
            if np.ptp(series.y) == 0
            else "too_short" if len(series.y) < 10 else "ok"
        )
        if model["status"] != "ok":
            assert set(list(model.values())[2:]) == {None}
            continue
        d, sd, n, k = (model[name] for name in ("d", "sd", "n_obs", "n_params"))
        active_regressors = [j for j, slope in enumerate(model["beta"]) if slope != 0]
        has_constant = model["constant"] is not None
        n_arma = sum(len(model[f]) for f in ("ar", "ma", "sar", "sma"))
        assert n == len(series.y) - d - 52 * sd and not (has_constant and d + sd > 1)
        assert (
            min(map(dense.smallest_root, dense.build_arma_polynomials(model))) >= 1.01
        )

        errors = dense.difference(series.y - series.x @ model["beta"], d, sd) - (
            model["constant"] or 0
        )
        assert model["loglik"] == approx(
            dense.loglik(
                errors, dense.build_covariance_matrix(model, n), model["sigma2"]
            )[0],
            abs=1e-4,
        )
        assert model["aicc"] == approx(dense.aicc(model["loglik"], k, n))
        if np.abs(errors).max() > 0.001:
            assert k == n_arma + has_constant + len(active_regressors) + 1
            design = np.column_stack(
                [
                    np.ones((n, int(has_constant))),
                    dense.difference(series.x[:, active_regressors], d, sd),
                ]
            )
            coefficients = [-1 / 1.01, -0.95, *COEFFICIENT_GRID, 0.95, 1 / 1.01]
            for ar, ma in [
                *product(coefficients, [0.0]),
                *product([0.0], coefficients),
            ]:
                baseline_loglik = first_order_loglik(
                    design, dense.difference(series.y, d, sd), ar, ma
                )
                assert (
                    dense.aicc(baseline_loglik, k - n_arma + bool(ar or ma), n)
                    > model["aicc"] - 2
                )


def test_exact_fit_finds_global_optimum(spark, data_dir):
    models = {
        row["store_number"]: row
        for row in collect_rows(fits.arima_exact_ml_fit(spark, data_dir))
    }
    for store, series in load_store_series(data_dir).items():
        assert (store in models) == (
            len(series.y) >= 20
            and np.abs(dense.residuals(series.design, series.y)).max() > 0.001
        )
        if model := models.get(store):
            ar = model["ar"]
            ma = model["ma"]
            errors = series.y - model["intercept"] - series.x @ model["beta"]
            expected = dense.loglik(
                errors,
                dense.build_covariance_matrix({"ar": [ar], "ma": [ma]}, model["n_obs"]),
            )
            assert (model["loglik"], model["sigma2"]) == approx(expected, rel=1e-7)
            assert max(abs(ar), abs(ma)) <= 0.99
            assert (
                max(
                    first_order_loglik(series.design, series.y, *pair)
                    for pair in product(COEFFICIENT_GRID, COEFFICIENT_GRID)
                )
                < expected[0] + 1e-4
            )
            for perturbation in [(0, 0), (0.01, 0), (-0.01, 0), (0, 0.01), (0, -0.01)]:
                perturbed_model = dict(
                    zip(
                        ("ar", "ma"),
                        np.clip(np.add((ar, ma), perturbation), -0.99, 0.99)[:, None],
                    )
                )
                assert (
                    dense.compute_gls_loglik(
                        series.design,
                        series.y,
                        dense.build_covariance_matrix(perturbed_model, len(series.y)),
                    )
                    < expected[0] + 1e-4
                )


def test_conditional_fit_finds_global_optimum(spark, data_dir):
    models = {
        row["store_number"]: row
        for row in collect_rows(fits.arima_css_fit(spark, data_dir))
    }
    for store, series in load_store_series(data_dir).items():
        assert (store in models) == (len(series.y) > 104)
        if model := models.get(store):
            perturbations = np.array(
                [(0, 0), (0.01, 0), (-0.01, 0), (0, 0.01), (0, -0.01)]
            )
            ma, sma = np.r_[
                np.clip(perturbations + [model["ma"], model["sma"]], -0.99, 0.99),
                list(product(COEFFICIENT_GRID, COEFFICIENT_GRID)),
            ].T
            innovations = [np.zeros_like(ma)] * 53
            for w in dense.difference(series.y, 1, 1).round(2):
                innovations.append(
                    w
                    - ma * innovations[-1]
                    - sma * innovations[-52]
                    - ma * sma * innovations[-53]
                )
            css = np.sum(np.square(innovations), axis=0)
            assert (model["css"], model["sigma2"]) == approx(
                (css[0], css[0] / (len(series.y) - 53)), rel=1e-9
            )
            assert css[0] <= css.min() * (1 + 1e-9)
            assert css[0] > 0 or (model["ma"], model["sma"], model["css"]) == (0, 0, 0)


def test_ar1_forecast_matches_alternating_least_squares(spark, data_dir):
    results = group_rows(
        collect_rows(fixed.forecast_ar1_errors(spark, data_dir)), "store_number"
    )
    series_by_store = {
        store: series
        for store, series in load_store_series(data_dir).items()
        if len(series.y) >= 20
    }
    assert results.keys() == series_by_store.keys()
    for store, series in series_by_store.items():
        rho = 0.0
        for _ in range(500):
            beta = dense.least_squares(
                series.design[1:] - rho * series.design[:-1],
                series.y[1:] - rho * series.y[:-1],
            )
            errors = series.y - series.design @ beta
            previous_rho = rho
            rho = (
                np.clip(
                    errors[1:] @ errors[:-1] / (errors[:-1] @ errors[:-1]), -0.99, 0.99
                )
                if errors[:-1] @ errors[:-1] >= 1e-6
                else 0.0
            )
            if abs(rho - previous_rho) < 1e-9:
                break
        dates, x = dense.build_future_calendar(series.dates[-1], 18)
        expected = beta[0] + x @ beta[1:] + rho ** np.arange(1, 19) * errors[-1]
        assert [row["date"] for row in results[store]] == dates
        assert results[store][0]["rho"] == approx(rho, abs=1e-7)
        assert column_to_array(results[store], "fc_base_units") == approx(
            expected, abs=1e-7 * np.abs(series.y).max()
        )


def iter_cleaned_settings(data_dir):
    def finite_or_zero(value):
        return value if value is not None and np.isfinite(value) else 0.0

    for setting in read_table_rows(data_dir, "model_settings"):
        coefficients = {
            name: [finite_or_zero(value) for value in setting[name] or []]
            for name in ("ar", "ma", "sar", "sma")
        }
        beta = np.array(
            [finite_or_zero((setting["beta"] or {}).get(name)) for name in REGRESSORS]
        )
        yield setting | coefficients | {
            "beta": beta,
            "intercept": finite_or_zero(setting["intercept"]),
        }


def iter_settings_with_regression_errors(data_dir):
    series_by_store = load_store_series(data_dir)
    for setting in iter_cleaned_settings(data_dir):
        if (
            (series := series_by_store.get(setting["store_number"]))
            and setting["d"] in (0, 1, 2)
            and setting["sd"] in (0, 1)
        ):
            yield setting, series, series.y - setting["intercept"] - series.x @ setting[
                "beta"
            ]


def test_root_check_matches_dense_reference(spark, data_dir):
    expected = []
    for setting in iter_cleaned_settings(data_dir):
        roots = [
            dense.smallest_root(polynomial)
            for polynomial in dense.build_arma_polynomials(setting)
        ]
        ar_root, ma_root = (root if np.isfinite(root) else None for root in roots)
        check_result = {
            "ar_root": ar_root,
            "ma_root": ma_root,
            "accepted": bool(min(roots) >= 1.01),
        }
        expected.append({"setting_id": setting["setting_id"], **check_result})
    assert_same_rows(collect_rows(fits.arima_root_check(spark, data_dir)), expected)


def test_settings_are_scored_by_exact_likelihood(spark, data_dir):
    expected = []
    for setting, _, errors in iter_settings_with_regression_errors(data_dir):
        differenced = dense.difference(errors, setting["d"], setting["sd"])
        n = len(differenced)
        k = 1 + sum(len(setting[name]) for name in ("ar", "ma", "sar", "sma"))
        if (
            n > k + 1
            and np.abs(differenced).max() > 0.001
            and dense.smallest_root(dense.build_arma_polynomials(setting)[0]) >= 1.001
        ):
            loglik, sigma2 = dense.loglik(
                differenced, dense.build_covariance_matrix(setting, n)
            )
            scores = {
                "n_obs": n,
                "sigma2": sigma2,
                "loglik": loglik,
                "aicc": dense.aicc(loglik, k, n),
            }
            expected.append({"setting_id": setting["setting_id"], **scores})
    assert_same_rows(
        collect_rows(fits.score_model_settings(spark, data_dir)), expected, rel=1e-8
    )


def test_forecast_from_settings_matches_arima_recursion(spark, data_dir):
    expected = []
    for setting, series, errors in iter_settings_with_regression_errors(data_dir):
        ar, ma = dense.build_arma_polynomials(setting)
        ar = np.convolve(
            ar, dense.build_differencing_polynomial(setting["d"], setting["sd"])
        )
        n = len(errors)
        horizon = 18 if setting["horizon"] is None else setting["horizon"]
        if horizon < 1 or n < len(ar):
            continue
        extended_errors = np.r_[errors, np.zeros(horizon)]
        innovations = np.zeros(n + horizon)
        for t in range(len(ar) - 1, n + horizon):
            residual = (
                ar @ extended_errors[t::-1][: len(ar)]
                - ma[: t + 1] @ innovations[t::-1][: len(ma)]
            )
            if t < n:
                innovations[t] = residual
            else:
                extended_errors[t] = -residual
        dates, x = dense.build_future_calendar(series.dates[-1], horizon)
        for step, value in enumerate(
            extended_errors[n:] + setting["intercept"] + x @ setting["beta"]
        ):
            forecast = {"step": step + 1, "date": dates[step], "fc_base_units": value}
            expected.append({"setting_id": setting["setting_id"], **forecast})
    assert_same_rows(
        collect_rows(fixed.forecast_from_settings(spark, data_dir)),
        expected,
        rel=1e-8,
        abs_tol=1e-6,
    )


def fit(
    spark, series_by_key: dict, layout=PRODUCT_LAYOUT.with_regressors(), orders=None
) -> dict:
    rows = [
        row
        for key, values in series_by_key.items()
        for row in make_panel_rows(key, values)
    ]
    fitted_df = fit_models(
        spark.createDataFrame(rows, SCHEMAS["product_weeks"]), layout, orders
    )
    return {model["unique_id"]: model for model in collect_rows(model_table(fitted_df))}


def test_order_search_identifies_known_processes(spark):
    t = np.arange(520)
    models = fit(
        spark,
        {
            "ar2": 100 + 10 * arma(520, ar=[0.6, -0.5], seed=1),
            "drift": np.cumsum(5 + 10 * arma(260, seed=2)),
            "seasonal": 100 + 20 * np.sin(2 * np.pi * t[:260] / 52) + arma(260, seed=3),
            "seasonal ma": 100 + 10 * arma(520, ma=[0] * 51 + [0.5], seed=4),
            "short noise": 100 + 10 * arma(110, seed=5),
        },
    )
    psi = dense.impulse_response(*dense.build_arma_polynomials(models["ar2"]), 6)
    assert psi == approx(
        dense.impulse_response(np.array([1, -0.6, 0.5]), np.ones(1), 6), abs=0.12
    )
    assert (models["drift"]["d"], models["drift"]["constant"]) == (
        1,
        approx(5, abs=1.5),
    )
    assert (models["seasonal"]["sd"], models["short noise"]["sd"]) == (1, 0)
    assert dense.impulse_response(
        *dense.build_arma_polynomials(models["seasonal ma"]), 53
    )[52] == approx(0.5, abs=0.12)


def test_fixed_order_seasonal_fit_recovers_true_coefficients(spark):
    months = np.array([week(t).month for t in range(800)])
    errors = arma(
        800, ar=-dense.build_lag_polynomial([0.5, 0.2], [0.7], -1)[1:], seed=6
    )
    layout = PRODUCT_LAYOUT.with_regressors("month")
    orders = Orders(p=2, sp=1, constant=True)
    model = fit(spark, {"a": 500 + 30 * months + 10 * errors}, layout, orders)["a"]
    assert [*model["ar"], *model["sar"]] == approx([0.5, 0.2, 0.7], abs=0.08)
    assert model["beta"] == approx([30], abs=1)


def test_fixed_order_seasonal_ar_uses_same_bound_as_other_coefficients(spark):
    y = 500 + np.tile(100 * arma(52, seed=7), 5) + arma(260, seed=8)
    assert fit(spark, {"a": y}, orders=Orders(sp=1, constant=True))["a"][
        "sar"
    ] == approx([0.99])


def test_negative_orders_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        Orders(q=-1)
