"""Stationarity tests and differencing order selection (Hyndman and Khandakar, 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.arrays import differences, kpss_statistic, let
from panelcast.functions.frames import with_column_evaluated_once
from panelcast.functions.numbers import CONSTANT_TOLERANCE
from panelcast.layout import Layout
from panelcast.operators.packing import pack_series
from panelcast.operators.regression import with_residuals
from panelcast.operators.seasonality import with_seasonal_strength

# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL = 0.463
MAX_DIFFERENCES = 2


def run_kpss_tests(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return the KPSS statistics `kpss_0` to `kpss_2` by differencing order, and the lowest stationary order `d`, capped at 2."""
    candidates = f"array(series_y, {differences('series_y')}, {differences(differences('series_y'))})"
    statistics = expr(
        f"transform({candidates}, stage -> {kpss_statistic('stage', CONSTANT_TOLERANCE)})"
    )
    return with_column_evaluated_once(
        pack_series(panel, layout.with_regressors()), "kpss", statistics
    ).select(
        *layout.keys,
        *(expr(f"kpss[{d}] AS kpss_{d}") for d in range(MAX_DIFFERENCES + 1)),
        expr(
            f"if(kpss[0] <= {KPSS_CRITICAL}d, 0, if(kpss[1] <= {KPSS_CRITICAL}d, 1, 2)) AS d"
        ),
    )


def with_differencing(packed_df: DataFrame, layout: Layout) -> DataFrame:
    """Add the seasonal `strength` and differencing orders `sd` and `d` of each packed series.

    Both tests run on the regression residuals, so regressor effects are not differenced away. Seasonal
    differencing is selected and applied first, then the KPSS tests run on the result, excluding missing weeks.
    """
    seasonal_df = with_seasonal_strength(
        with_residuals(packed_df, layout),
        "residuals",
        layout.period,
        CONSTANT_TOLERANCE,
    )
    masked_residuals = (
        "zip_with(residuals, series_known, (r, known) -> if(known, r, NULL))"
    )
    adjusted_residuals = let(
        "r", masked_residuals, f"if(sd = 1, {differences('r', layout.period)}, r)"
    )
    init_state = f"named_struct('d', 0, 'values', {adjusted_residuals})"
    needs_diff = f"stage.d = passed AND {kpss_statistic('stage.values', CONSTANT_TOLERANCE)} > {KPSS_CRITICAL}d"
    next_state = (
        f"named_struct('d', stage.d + 1, 'values', {differences('stage.values')})"
    )
    result = f"aggregate(sequence(0, {MAX_DIFFERENCES - 1}), {init_state}, (stage, passed) -> if({needs_diff}, {next_state}, stage))"
    return with_column_evaluated_once(seasonal_df, "d", expr(f"{result}.d")).drop(
        "residuals"
    )


def choose_differencing(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return the keys, seasonal `strength` and differencing orders `sd` and `d` of each series."""
    return with_differencing(pack_series(panel, layout), layout).select(
        *layout.keys, "strength", "sd", "d"
    )
