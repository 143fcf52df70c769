"""Check that forecasts match known values and outperform the naive baseline on held-out weeks."""

from datetime import date, timedelta
from statistics import geometric_mean

import numpy as np
import pytest
from pyspark.sql.functions import rand
from pytest import approx

from panelcast.functions.blocks import apply_block_kernel
from panelcast.layout import CALENDAR_COLUMNS, PRODUCT_LAYOUT, STORE_LAYOUT
from panelcast.operators import arima
from panelcast.operators.arima import Orders
from panelcast.operators.arima.gaps import estimate_missing_weeks
from panelcast.operators.arima.prediction import with_projection
from panelcast.plans.evaluation.accuracy import rolling_backtest_arima
from panelcast.plans.forecasting import automatic, fixed
from panelcast.sources.tables import SCHEMAS, read_table
from tests import dense
from tests.awkward import arma, make_panel_rows, week, write_rows
from tests.support import (
    REGRESSORS,
    assert_same_rows,
    column_to_array,
    group_rows,
    collect_rows,
    load_store_series,
    read_table_rows,
)

STEPS = np.arange(1, 19)


def get_following_weeks(last_date: date, num_weeks: int = 18) -> list[date]:
    return [last_date + timedelta(weeks=step) for step in range(1, num_weeks + 1)]


def get_dates(rows: list[dict]) -> list[date]:
    return [row["date"] for row in rows]


def load_observed_units(
    data_dir: str, normalize_date=lambda day: day
) -> dict[str | None, dict[date, float]]:
    valid_rows = [
        row
        for row in read_table_rows(data_dir, "product_weeks")
        if row["date"] and row["base_units"] is not None
    ]
    valid_rows = [
        row | {"date": normalize_date(row["date"])}
        for row in valid_rows
        if np.isfinite(row["base_units"])
    ]
    return {
        key: {
            day: column_to_array(day_rows, "base_units").mean()
            for day, day_rows in group_rows(rows, "date").items()
        }
        for key, rows in group_rows(valid_rows, "unique_id").items()
    }


def compute_error_ratio(forecasts: dict, series: dict) -> float:
    """Return the geometric mean of forecast-to-naive absolute error ratios on each series' last 18 values."""
    errors = [
        (
            np.abs(column_to_array(rows, "fc_base_units") - y[-18:]).sum(),
            np.abs(y[-19] - y[-18:]).sum(),
        )
        for key, rows in forecasts.items()
        if len(y := np.array(series[key])) > 18
    ]
    return geometric_mean(
        [
            model_error / naive_error
            for model_error, naive_error in errors
            if model_error > 0 and naive_error > 0
        ]
    )


@pytest.fixture(scope="module")
def held_out_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample panels with the last 18 dates of each series removed."""
    output_dir = tmp_path_factory.mktemp("held-out")
    for table, key in (("store_weeks", "store_number"), ("product_weeks", "unique_id")):
        series = group_rows(
            [row for row in read_table_rows(sample_dir, table) if row["date"]], key
        ).values()
        train_rows = [
            row
            for rows in series
            for row in rows
            if row["date"] < sorted(set(get_dates(rows)))[-18:][0]
        ]
        write_rows(
            output_dir / f"{table}.parquet",
            table,
            [tuple(row.values()) for row in train_rows],
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "orders, mean, spread",
    [
        (
            Orders(constant=True),
            lambda y: np.full(18, y.mean()),
            lambda y: np.full(18, y.std()),
        ),
        (
            Orders(d=1),
            lambda y: np.full(18, y[-1]),
            lambda y: np.sqrt(STEPS * np.mean(np.diff(y) ** 2)),
        ),
        (
            Orders(d=1, constant=True),
            lambda y: y[-1] + STEPS * np.diff(y).mean(),
            lambda y: np.sqrt(STEPS) * np.diff(y).std(),
        ),
        (
            Orders(sd=1),
            lambda y: y[-52:-34],
            lambda y: np.full(18, np.mean((y[52:] - y[:-52]) ** 2) ** 0.5),
        ),
    ],
    ids=["mean", "random walk", "drift", "seasonal naive"],
)
def test_fixed_orders_match_closed_form_forecasts(spark, orders, mean, spread):
    y = (500 + 40 * arma(120, ar=[0.8])).round(2)
    panel_df = spark.createDataFrame(make_panel_rows(1, y), SCHEMAS["store_weeks"])
    layout = STORE_LAYOUT.with_regressors()
    rows = group_rows(
        collect_rows(arima.predict(arima.fit_models(panel_df, layout, orders), layout)),
        "store_number",
    )[1]
    assert get_dates(rows) == get_following_weeks(week(119))
    assert column_to_array(rows, "fc_base_units") == approx(mean(y), rel=1e-9)
    assert column_to_array(rows, "std_error") == approx(spread(y), rel=1e-9)


def test_automatic_forecast_matches_conditional_mean(spark, data_dir):
    fitted_df = arima.fit_models(
        read_table(spark, data_dir, "store_weeks"), STORE_LAYOUT
    )
    results = group_rows(
        collect_rows(arima.with_intervals(arima.predict(fitted_df, STORE_LAYOUT, 60))),
        "store_number",
    )
    for store, s in load_store_series(data_dir).items():
        rows = results[store]
        model = rows[0]
        values = column_to_array(rows, "fc_base_units")
        std_errors = column_to_array(rows, "std_error")
        assert (
            get_dates(rows) == get_following_weeks(s.dates[-1], 60)
            and np.isfinite(values).all()
        )
        assert column_to_array(rows, "hi_80") == approx(
            values + 1.281552 * std_errors, rel=1e-12
        )
        assert column_to_array(rows, "lo_95") == approx(
            values - 1.959964 * std_errors, rel=1e-12
        )
        if np.ptp(s.y) == 0:
            assert set(values) == {s.y[0]} and not std_errors.any()
            continue
        future_x = np.column_stack([column_to_array(rows, name) for name in REGRESSORS])
        expected = future_x @ model["beta"] + dense.forecast_errors(
            model, s.y - s.x @ model["beta"], 60
        )
        assert values == approx(expected, abs=1e-7 * np.abs(s.y).max())
        ar, ma = dense.build_arma_polynomials(model)
        psi = dense.impulse_response(
            np.convolve(
                ar, dense.build_differencing_polynomial(model["d"], model["sd"])
            ),
            ma,
            60,
        )
        assert std_errors == approx(np.sqrt(model["sigma2"] * np.cumsum(psi**2)))


def test_forecast_is_independent_of_row_order_and_other_series(spark, sample_dir):
    panel_df = read_table(spark, sample_dir, "store_weeks")
    subset_df = panel_df.filter("store_number % 3 = 0").orderBy(rand(1)).repartition(5)
    expected = [
        row
        for row in collect_rows(arima.forecast(panel_df, STORE_LAYOUT))
        if (row["store_number"] or 1) % 3 == 0
    ]
    assert_same_rows(
        collect_rows(arima.forecast(subset_df, STORE_LAYOUT)), expected, abs_tol=1e-6
    )


def test_store_forecast_dates_start_at_last_observed_week_and_values_beat_naive(
    spark, sample_dir, held_out_dir
):
    series = load_store_series(sample_dir)
    results = group_rows(
        collect_rows(automatic.forecast_stores(spark, held_out_dir)), "store_number"
    )
    assert {store: get_dates(rows) for store, rows in results.items()} == {
        k: s.dates[-19:-1] for k, s in series.items()
    }
    assert (
        compute_error_ratio(results, {store: s.y for store, s in series.items()}) < 0.85
    )


def test_intervals_cover_held_out_weeks(spark, sample_dir, held_out_dir):
    results = group_rows(
        collect_rows(automatic.forecast_intervals(spark, held_out_dir)), "store_number"
    )
    pairs = [
        pair
        for k, s in load_store_series(sample_dir).items()
        if np.ptp(s.y)
        for pair in zip(results[k], s.y[-18:])
    ]
    assert np.mean(
        [row["lo_80"] <= actual <= row["hi_80"] for row, actual in pairs]
    ) == approx(0.8, abs=0.1)
    assert (
        np.mean([row["lo_95"] <= actual <= row["hi_95"] for row, actual in pairs])
        > 0.85
    )


@pytest.mark.parametrize("query", [automatic.forecast_products, fixed.pooled_forecast])
def test_product_forecasts_beat_naive(spark, sample_dir, held_out_dir, query):
    results = group_rows(collect_rows(query(spark, held_out_dir)), "unique_id")
    assert (
        compute_error_ratio(
            results,
            {
                key: list(units.values())
                for key, units in load_observed_units(sample_dir).items()
            },
        )
        < 0.85
    )


def test_pooled_forecast_covers_all_series_and_is_scale_equivariant(
    spark, awkward_dir, tmp_path
):
    rows = read_table_rows(awkward_dir, "product_weeks")
    scaled_rows = [
        tuple(
            (
                row | {"base_units": row["base_units"] and row["base_units"] * 1e-5}
            ).values()
        )
        for row in rows
    ]
    write_rows(tmp_path / "product_weeks.parquet", "product_weeks", scaled_rows)
    baseline, scaled = (
        group_rows(collect_rows(fixed.pooled_forecast(spark, d)), "unique_id")
        for d in (awkward_dir, tmp_path)
    )
    observed = load_observed_units(awkward_dir)
    assert baseline.keys() == observed.keys()
    for key, units in observed.items():
        assert get_dates(baseline[key]) == get_following_weeks(max(units))
        assert column_to_array(scaled[key], "fc_base_units") * 1e5 == approx(
            column_to_array(baseline[key], "fc_base_units"), rel=1e-8
        )


def test_backtest_pairs_each_fold_with_its_test_rows(spark, awkward_dir):
    results = collect_rows(rolling_backtest_arima(spark, awkward_dir))
    assert all(np.isfinite(row.pop("fc_base_units")) for row in results)
    expected = [
        dict(
            store_number=store,
            fold=fold,
            step=t - cutoff + 1,
            date=s.dates[t],
            actual=s.y[t],
            naive=s.y[cutoff - 1],
        )
        for store, s in load_store_series(awkward_dir).items()
        for fold in (1, 2, 3)
        if (cutoff := len(s.y) - 18 * fold) >= 20
        for t in range(cutoff, cutoff + 18)
    ]
    assert_same_rows(results, expected)


def run_forecast_query(spark, query, data_dir, values, promotions=()) -> list[dict]:
    write_rows(
        data_dir / "store_weeks.parquet",
        "store_weeks",
        make_panel_rows(1, values) + make_panel_rows(2, values[:23]),
    )
    write_rows(
        data_dir / "store_promotions.parquet", "store_promotions", list(promotions)
    )
    return sorted(
        collect_rows(query(spark, str(data_dir))),
        key=lambda row: (row["store_number"], row["date"]),
    )


def test_backtest_does_not_leak_future_data(spark, tmp_path):
    y = 500 + 40 * arma(90, ar=[0.8])
    baseline = run_forecast_query(spark, rolling_backtest_arima, tmp_path, y)
    perturbed = run_forecast_query(
        spark, rolling_backtest_arima, tmp_path, np.r_[y[:-18], np.zeros(18)]
    )
    assert len(baseline) == 54
    assert column_to_array(perturbed, "fc_base_units") == approx(
        column_to_array(baseline, "fc_base_units"), rel=1e-12
    )


def test_saved_models_use_new_observations_without_refitting(spark, tmp_path):
    y = (500 + 40 * arma(150, ar=[0.8])).round(2)
    shock = np.r_[np.zeros(146), 50, -80, 120, 300]
    runs = [
        run_forecast_query(
            spark, automatic.forecast_from_saved_models, tmp_path, y + k * shock
        )
        for k in range(3)
    ]
    baseline, single_shock, double_shock = (
        column_to_array(rows, "fc_base_units") for rows in runs
    )
    assert get_dates(runs[0]) == get_following_weeks(week(149)) and runs[0][0][
        "trained_through"
    ] == week(145)
    assert single_shock[0] > baseline[0] + 100
    assert double_shock - single_shock == approx(single_shock - baseline, abs=1e-6)


def test_saved_models_are_reused_and_fallbacks_are_flagged(spark):
    train_data = make_panel_rows(1, np.arange(120) ** 2) + make_panel_rows(2, [0] * 56)
    scoring_data = (
        make_panel_rows(1, np.arange(101, 120) ** 2)
        + make_panel_rows(2, [0] * 56 + [900, 5000])
        + make_panel_rows(None, [1, 2])
    )
    train_data, scoring_data = (
        spark.createDataFrame(rows, SCHEMAS["store_weeks"])
        for rows in (train_data, scoring_data)
    )
    models_df = arima.model_table(
        arima.fit_models(train_data, STORE_LAYOUT, Orders(sd=1))
    )
    forecast_df = arima.predict(
        arima.attach_models(scoring_data, STORE_LAYOUT, models_df), STORE_LAYOUT
    )
    results = set(
        forecast_df.select(
            "store_number", "basis", "fc_base_units", "std_error"
        ).collect()
    )
    assert results == {
        (1, "last_value", 119**2, None),
        (2, "constant", 0, None),
        (None, "no_model", None, None),
    }


def test_forecasts_are_finite_for_any_history_length(spark, sample_dir):
    histories = group_rows(
        read_table_rows(sample_dir, "store_histories"), "store_number"
    )
    results = group_rows(
        collect_rows(
            arima.forecast(
                read_table(spark, sample_dir, "store_histories"), STORE_LAYOUT
            )
        ),
        "store_number",
    )
    assert results.keys() == histories.keys()
    for store, rows in results.items():
        assert get_dates(rows) == get_following_weeks(histories[store][-1]["date"])
        assert np.isfinite(column_to_array(rows, "fc_base_units")).all()


def test_short_series_constant_is_selected_by_aicc_when_defined(spark):
    rows = (
        make_panel_rows(1, [3, -2, 1, -3, 2, -1])
        + make_panel_rows(2, [103, 98, 101, 97, 102, 99])
        + make_panel_rows(3, [3, -2, 5])
    )
    fitted_df = arima.fit_models(
        spark.createDataFrame(rows, SCHEMAS["store_weeks"]),
        STORE_LAYOUT.with_regressors(),
    )
    assert dict(fitted_df.select("store_number", "constant").collect()) == {
        1: None,
        2: approx(100, abs=1),
        3: approx(2),
    }


def test_missing_future_regressor_raises_with_series_key(spark):
    panel_df = spark.createDataFrame(
        make_panel_rows(77, 100 + arma(30)), SCHEMAS["store_weeks"]
    )
    future_df = spark.range(1, 11).selectExpr(
        "77L AS store_number", "int(id) AS step", "0.5d AS random_number"
    )
    with pytest.raises(Exception, match='"store_number":77} lacks a future regressor'):
        arima.forecast(panel_df, STORE_LAYOUT, future=future_df).collect()


def test_kernel_failure_raises_with_series_key(spark):
    def invert(block):
        return {"inverse": np.linalg.inv(block.y[:, :, None])[:, 0, 0]}

    series_df = spark.range(-3, 4, numPartitions=1).selectExpr(
        "id + 50 AS store_number", "array(double(id)) AS y"
    )
    with pytest.raises(
        Exception, match='"store_number":50} cannot be computed: Singular matrix'
    ):
        series_df.select(
            apply_block_kernel(
                invert, ["y"], "inverse double", named_by=STORE_LAYOUT.keys
            )
        ).collect()


@pytest.mark.parametrize(
    "query", [automatic.forecast_from_saved_models, automatic.resumable_forecast_run]
)
def test_saved_model_and_resumable_forecasts_beat_naive(
    spark, sample_dir, held_out_dir, query
):
    results = group_rows(collect_rows(query(spark, held_out_dir)), "store_number")
    assert (
        compute_error_ratio(
            results, {store: s.y for store, s in load_store_series(sample_dir).items()}
        )
        < 0.9
    )


def test_backtest_beats_naive(spark, sample_dir):
    store_groups = group_rows(
        collect_rows(rolling_backtest_arima(spark, sample_dir).filter("fold = 1")),
        "store_number",
    ).values()
    errors = [
        [
            np.abs(column_to_array(rows, name) - column_to_array(rows, "actual")).sum()
            for name in ("fc_base_units", "naive")
        ]
        for rows in store_groups
    ]
    assert (
        geometric_mean(
            [
                model_error / naive_error
                for model_error, naive_error in errors
                if model_error > 0 and naive_error > 0
            ]
        )
        < 0.9
    )


def test_promotion_lift_is_positive_for_most_stores(spark, sample_dir):
    lifts = dict(
        automatic.forecast_with_promotions(spark, sample_dir)
        .select("store_number", "lift")
        .collect()
    )
    assert np.mean([lift > 0 for lift in lifts.values() if lift]) >= 0.7


def test_reconciled_forecasts_match_weighted_projection_of_base_forecasts(
    spark, data_dir
):
    counties = {
        row["store_number"]: row["county"]
        for row in read_table_rows(data_dir, "store_directory")
    }
    series = load_store_series(data_dir)
    dates = sorted({day for s in series.values() for day in s.dates})
    sales = np.array(
        [
            [dict(zip(s.dates, s.y)).get(day, 0) for day in dates]
            for s in series.values()
        ]
    )
    results = group_rows(
        collect_rows(automatic.forecast_hierarchy(spark, data_dir)), "date"
    )
    assert list(results) == get_following_weeks(dates[-1])

    def get_store_mask(node: dict) -> list[bool]:
        depth = ("total", "county", "store").index(node["level"])
        return [
            (counties.get(key), key)[:depth]
            == (node["county"], node["store_number"])[:depth]
            for key in series
        ]

    for nodes in results.values():
        assert len(nodes) == len(series) + len(set(map(counties.get, series))) + 1
        summing_matrix = 1.0 * np.array(list(map(get_store_mask, nodes)))
        base_forecasts = column_to_array(nodes, "base_forecast")
        is_store = np.array([node["level"] == "store" for node in nodes])
        constraints = (
            np.eye(len(nodes)) - summing_matrix @ (summing_matrix.T * is_store)
        )[~is_store]
        weighted_constraints = constraints * np.mean(
            np.diff((summing_matrix @ sales).round(2)) ** 2, axis=1
        )
        expected = (
            base_forecasts
            - weighted_constraints.T
            @ np.linalg.lstsq(
                weighted_constraints @ constraints.T, constraints @ base_forecasts
            )[0]
        )
        assert column_to_array(nodes, "fc_base_units") == approx(
            expected, rel=1e-7, abs=1e-4
        )


def test_five_year_gap_in_random_walk_is_imputed_with_conditional_mean(spark):
    walks = {
        str(seed): (500 + 10 * np.cumsum(arma(460, seed=seed))).round(2)
        for seed in range(3)
    }
    missing_mask = np.isin(np.arange(478), [*range(100, 360), *range(460, 478)])
    layout = PRODUCT_LAYOUT.with_regressors(*CALENDAR_COLUMNS)
    rows = [
        row
        for key, y in walks.items()
        for row in make_panel_rows(key, np.where(missing_mask[:460], np.nan, y))
    ]
    panel_df = spark.createDataFrame(rows, SCHEMAS["product_weeks"])
    results = group_rows(
        collect_rows(estimate_missing_weeks(panel_df, PRODUCT_LAYOUT)), "unique_id"
    )
    x = np.array([[day.day, day.month, day.year] for day in map(week, range(478))])
    for model in collect_rows(arima.fit_models(panel_df, layout)):
        regression_effect, y = x @ model["beta"], np.pad(
            walks[model["unique_id"]], (0, 18)
        )
        loglik, errors = dense.marginalize_missing_weeks(
            model, y - regression_effect, missing_mask
        )
        assert model["converged"] and model["loglik"] == approx(loglik, abs=1e-4)
        assert column_to_array(results[model["unique_id"]], "fc_base_units") == approx(
            (errors + regression_effect)[missing_mask], abs=1e-4
        )


def test_planned_discount_adds_lift_only_in_promotion_week(spark, tmp_path):
    past_promotions = [(t, 1, week(t), week(t), 10.0) for t in range(30, 150, 7)]
    y = (
        500
        + 10 * arma(150, ar=[0.5])
        + 200 * np.isin(np.arange(150), range(30, 150, 7))
    )
    planned_promotions = [
        (1, 1, week(152), week(152), 5.0),
        (2, 2, week(25), week(25), 5.0),
    ]
    baseline = run_forecast_query(
        spark, automatic.forecast_with_promotions, tmp_path, y, past_promotions
    )
    promoted = run_forecast_query(
        spark,
        automatic.forecast_with_promotions,
        tmp_path,
        y,
        past_promotions + planned_promotions,
    )
    assert (promoted[0]["lift"], promoted[-1]["lift"]) == (approx(20, abs=1), 0)
    assert np.flatnonzero(column_to_array(promoted, "discount_pct")).tolist() == [2, 20]
    incremental_sales = column_to_array(promoted, "fc_base_units") - column_to_array(
        baseline, "fc_base_units"
    )
    assert incremental_sales == approx(
        column_to_array(promoted, "lift") * column_to_array(promoted, "discount_pct"),
        abs=1e-9,
    )


def test_missing_weeks_are_excluded_from_likelihood_and_imputed(spark):
    y = (100 + 10 * arma(80, ar=[0.7], ma=[0.3])).round(2)
    layout = PRODUCT_LAYOUT.with_regressors()
    missing_mask = np.isin(np.arange(80), [1, 20, 21, 22, 50, 78])
    rows = [
        (*row[:2], None, *row[3:]) if is_missing else row
        for row, is_missing in zip(make_panel_rows("a", y), missing_mask)
    ]
    panel_df = spark.createDataFrame(rows, SCHEMAS["product_weeks"])
    fitted_df = arima.fit_models(panel_df, layout, Orders(p=1, q=1, constant=True))
    (model,) = collect_rows(with_projection(fitted_df, layout, 3))

    observed_idx = np.flatnonzero(~missing_mask)
    cov = dense.build_covariance_matrix(model, 83)
    errors = y[observed_idx] - model["constant"]
    assert (model["loglik"], model["sigma2"]) == approx(
        dense.loglik(errors, cov[np.ix_(observed_idx, observed_idx)])
    )
    for delta in ([0.01, 0], [-0.01, 0], [0, 0.01], [0, -0.01]):
        perturbed_cov = dense.build_covariance_matrix(
            {"ar": [model["ar"][0] + delta[0]], "ma": [model["ma"][0] + delta[1]]}, 80
        )
        assert (
            dense.compute_gls_loglik(
                np.ones((74, 1)),
                y[observed_idx],
                perturbed_cov[np.ix_(observed_idx, observed_idx)],
            )
            < model["loglik"]
        )
    expected = model["constant"] + cov[:, observed_idx] @ np.linalg.solve(
        cov[np.ix_(observed_idx, observed_idx)], errors
    )
    assert model["gap_errors"] + model["future_errors"] == approx(
        np.delete(expected, observed_idx)
    )


def test_all_gaps_and_future_weeks_have_plausible_estimates(spark, data_dir):
    results = group_rows(
        collect_rows(automatic.forecast_with_missing_weeks(spark, data_dir)),
        "unique_id",
    )
    observed = load_observed_units(
        data_dir, lambda day: day - timedelta(days=day.isoweekday() % 7)
    )
    assert results.keys() == {
        key for key, units in observed.items() if len(units) >= 20
    }
    in_range = []
    for key, rows in results.items():
        units = observed[key]
        gaps = [
            day
            for day in get_following_weeks(
                min(units), (max(units) - min(units)).days // 7
            )
            if day not in units
        ]
        assert get_dates(rows) == gaps + get_following_weeks(max(units))
        assert [row["kind"] for row in rows] == ["gap"] * len(gaps) + ["future"] * 18
        values, low, high = (
            column_to_array(rows, "fc_base_units"),
            min(units.values()),
            max(units.values()),
        )
        assert np.isfinite(values).all() and (
            high - low > 1e-9 or values == approx(low)
        )
        in_range += [
            low - 1e-9 <= value <= high + 1e-9 for value in values[: len(gaps)]
        ]
    assert np.mean(in_range) > 0.9


def test_century_long_gap_after_outlier_date_is_imputed(spark):
    rows = make_panel_rows("a", [95], week(-5200)) + make_panel_rows(
        "a", 100 + 5 * arma(110, ar=[0.5])
    )
    results = collect_rows(
        estimate_missing_weeks(
            spark.createDataFrame(rows, SCHEMAS["product_weeks"]), PRODUCT_LAYOUT
        )
    )
    assert sorted(get_dates(results)) == [
        week(t) for t in (*range(-5199, 0), *range(110, 128))
    ]
    assert np.abs(column_to_array(results, "fc_base_units") - 100).max() < 30


@pytest.mark.parametrize(
    "defect, message", [(None, "has a missing date"), (week(3), "has a repeated date")]
)
def test_null_or_duplicate_date_raises_with_series_key(spark, defect, message):
    rows = [*make_panel_rows(77, 100 + arma(30)), (77, defect, 1.0, 1, 1, 2020, 0.5)]
    with pytest.raises(Exception, match=f'"store_number":77}} {message}'):
        arima.forecast(
            spark.createDataFrame(rows, SCHEMAS["store_weeks"]), STORE_LAYOUT
        ).collect()
