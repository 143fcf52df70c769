"""Exact maximum likelihood estimation and selection of candidate models."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from panelcast.functions.blocks import BLOCK_STEPS, apply_block_kernel, expand_struct
from panelcast.functions.frames import null_safe_join
from panelcast.kernels.arma import fit_exact
from panelcast.kernels.design import build_regression
from panelcast.layout import Layout
from panelcast.operators.arima.pinned import (
    COEFFICIENTS_SCHEMA,
    Orders,
    to_coefficient_fields,
    build_fixed_order_candidate,
    with_fixed_differencing,
)
from panelcast.operators.arima.search import (
    propose_candidates,
    build_stable_model_space,
)
from panelcast.operators.packing import SERIES_COLUMNS, SERIES_INPUTS, pack_series
from panelcast.operators.stationarity import with_differencing

ESTIMATES_SCHEMA = (
    f"{COEFFICIENTS_SCHEMA}, constant double, beta array<double>, "
    "sigma2 double, loglik double, aicc double, n_params int, n_obs int, converged boolean"
)
# Convergence tolerances on the deviance: negligible for AICc comparison, and much tighter for fixed orders.
MODEL_SELECTION_TOLERANCE = 1e-2
FIXED_ORDER_TOLERANCE = 1e-6
# Use smaller blocks when a model's memory exceeds this many weeks, since each series' spectrum grows with it.
USUAL_MEMORY = 2048


def fit_models(
    panel: DataFrame, layout: Layout, orders: Orders | None = None, min_rows: int = 2
) -> DataFrame:
    """Fit a model to each series in a panel, using the given `orders` or selecting them by AICc.

    Returns the packed series with `status`, `d`, `sd`, the `ESTIMATES_SCHEMA` fields and `level`. The status is
    'constant' for a constant series (its value is in `level`), otherwise 'too_short' with fewer than `min_rows`
    observations, otherwise 'ok'. Differencing orders and estimates are null unless the status is 'ok'.

    AR polynomials subtract their coefficients and MA polynomials add them. `constant` is null if unused, and
    `beta` is 0 for a regressor that cannot be estimated. `converged` is false if the order search or the fit reached
    its iteration limit. Weeks with a null value are treated as missing.
    """
    return fit_packed(pack_series(panel, layout), layout, orders, min_rows)


def fit_packed(
    packed_df: DataFrame,
    layout: Layout,
    orders: Orders | None = None,
    min_rows: int = 2,
) -> DataFrame:
    """Fit models to series that are already packed. See `fit_models` for details."""
    period = layout.period
    is_fittable = col("status") == "ok"
    if orders is None:
        series_df = with_differencing(packed_df, layout)
        space = build_stable_model_space(period)
        candidates, tolerance = (
            propose_candidates(layout, is_fittable),
            MODEL_SELECTION_TOLERANCE,
        )
    else:
        series_df = with_fixed_differencing(packed_df, orders)
        space = orders.space(period)
        candidates, tolerance = [
            build_fixed_order_candidate(orders, layout, is_fittable)
        ], FIXED_ORDER_TOLERANCE
        min_rows = max(min_rows, orders.min_rows(period))

    status = (
        when(array_min("series_y") == array_max("series_y"), "constant")
        .when(size("series_y") - size("series_gaps") < min_rows, "too_short")
        .otherwise("ok")
    )
    block_divisor = max(
        int(space.memory(seasonal=orders is None or orders.sp > 0)) // USUAL_MEMORY, 1
    )
    options = {
        "block_steps": BLOCK_STEPS // block_divisor,
        "space": space,
        "period": period,
        "tolerance": tolerance,
    }

    def fit_candidate(candidate_col: str) -> Column:
        fields = [
            f"{candidate_col}.{field} AS {field}"
            for field in ("orders", "with_constant", "start")
        ]
        return apply_block_kernel(
            _estimate,
            [*SERIES_INPUTS, "d", "sd", *fields],
            ESTIMATES_SCHEMA,
            is_fittable,
            layout.keys,
            **options,
        )

    def select_lower_aicc(best: Column, candidate: Column) -> Column:
        return when(
            F.round(candidate["aicc"], 2) < F.round(best["aicc"], 2), candidate
        ).otherwise(best)

    candidate_cols = [f"_candidate{i}" for i in range(len(candidates))]
    candidates_df = series_df.withColumn("status", status).withColumns(
        dict(zip(candidate_cols, candidates))
    )
    fitted_df = candidates_df.withColumns(
        {f"{name}_fit": fit_candidate(name) for name in candidate_cols}
    )
    best_df = expand_struct(
        fitted_df,
        reduce(select_lower_aicc, (col(f"{name}_fit") for name in candidate_cols)),
    )
    best_df = best_df.withColumn(
        "converged",
        expr(
            " AND ".join(
                ["converged", *(f"{name}.searched" for name in candidate_cols)]
            )
        ),
    )
    level = expr("if(status = 'constant', series_y[0], NULL) AS level")
    differencing_cols = [
        when(is_fittable, col(name)).alias(name) for name in ("d", "sd")
    ]
    return best_df.select(
        *packed_df.columns,
        "status",
        *differencing_cols,
        *StructType.fromDDL(ESTIMATES_SCHEMA).names,
        level,
    )


def model_table(fitted_df: DataFrame) -> DataFrame:
    """Prepare fitted models for storage: drop the series data and add the last training date as `trained_through`."""
    return fitted_df.withColumn("trained_through", element_at("series_dates", -1)).drop(
        *SERIES_COLUMNS
    )


def attach_models(panel: DataFrame, layout: Layout, models_df: DataFrame) -> DataFrame:
    """Left join the current series to a stored `model_table`, returning the same format as `fit_models`.

    Series without a matching model get the status 'no_model'.
    """
    joined_df = null_safe_join(
        pack_series(panel, layout), models_df, layout.keys, "left"
    )
    return joined_df.withColumn("status", coalesce("status", lit("no_model")))


def _estimate(block, space, period, tolerance):
    """Fit a block of candidates and return the `ESTIMATES_SCHEMA` fields."""
    regression = build_regression(block, block.with_constant, period)
    partials, (weights, rss, deviance), converged = fit_exact(
        space, regression, block.orders, block.start, tolerance
    )
    # The noise floor counts toward the variance but not the residuals. This only matters for a perfect fit.
    deviance -= regression.n_obs * regression.least_rss / rss
    constant, beta = regression.coefficients(weights)
    n_arma = block.orders.sum(axis=1)
    return {
        **to_coefficient_fields(space, partials, block.orders),
        "constant": np.ma.masked_array(constant, ~block.with_constant),
        "beta": beta + 0.0,
        "sigma2": rss / regression.n_obs,
        "loglik": -deviance / 2,
        "aicc": regression.aicc(deviance, n_arma),
        "n_params": regression.n_params + n_arma,
        "n_obs": regression.n_obs,
        "converged": converged,
    }
