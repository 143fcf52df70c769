"""Mean, naive, drift and seasonal naive baselines, used as benchmarks and as fallbacks when fitting is not possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, inline, size

from panelcast.functions.arrays import mean
from panelcast.layout import FORECAST_COLUMN, DEFAULT_HORIZON, Layout
from panelcast.operators.packing import pack_series
from panelcast.operators.series import (
    explode_forecast_steps,
    collect_sorted_by_date,
    spread,
    step_date,
)


def _build_baseline_expressions(period: int) -> dict[str, str]:
    """Return the SQL for each method's `step`-ahead forecast from the first `origin` values of `y` and their `mean`."""
    return {
        "mean": "mean",
        "naive": "y[origin - 1]",
        "drift": "y[origin - 1] + try_divide(step * (y[origin - 1] - y[0]), origin - 1)",
        "seasonal_naive": f"if(origin >= {period}, y[origin - {period} + (step - 1) % {period}], NULL)",
    }


def forecast_baselines(
    panel: DataFrame, layout: Layout, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each series with every `method` it has enough history for. Lags count observations, not weeks."""
    origin_exprs = [
        "series_y AS y",
        "size(series_y) AS origin",
        "element_at(series_dates, -1) AS last_date",
    ]
    series = pack_series(panel, layout.with_regressors()).selectExpr(
        "*", *origin_exprs, f"{mean('series_y')} AS mean"
    )
    methods = _build_baseline_expressions(layout.period)
    wide = series.select("*", explode_forecast_steps(horizon)).select(
        *layout.keys,
        "step",
        step_date().alias(layout.date),
        *(F.expr(expr).alias(name) for name, expr in methods.items()),
    )
    long = wide.unpivot(
        [*layout.keys, "step", layout.date], list(methods), "method", FORECAST_COLUMN
    )
    return long.filter(col(FORECAST_COLUMN).isNotNull()).select(
        *layout.keys, "method", "step", layout.date, FORECAST_COLUMN
    )


def backtest_baselines(
    panel: DataFrame,
    layout: Layout,
    horizon: int = DEFAULT_HORIZON,
    tie_tolerance: float = 0.001,
) -> DataFrame:
    """Backtest every `method` at each origin with two seasonal cycles of history and a full horizon of actuals.

    Returns `n_origins`, `mae`, `rmse` and `best`, which flags the simplest method within `tie_tolerance` of the
    lowest MAE. Errors are computed and aggregated within each series' partition, so they are never shuffled.
    """
    first_origin = 2 * layout.period
    methods = _build_baseline_expressions(layout.period)
    with_running_mean = spread(panel, layout.keys).withColumn(
        "mean", avg(layout.target).over(layout.so_far())
    )
    history = collect_sorted_by_date(layout, col(layout.target).alias("y"), "mean")
    series = with_running_mean.groupBy(*layout.keys).agg(
        history["y"].alias("y"), history["mean"].alias("means")
    )
    errors = (
        series.filter(size("y") >= first_origin + horizon)
        .selectExpr(
            "*", f"explode(sequence({first_origin}, size(y) - {horizon})) AS origin"
        )
        .withColumn("mean", F.expr("means[origin - 1]"))
        .select("*", explode_forecast_steps(horizon))
        .select(
            *layout.keys,
            *(
                F.expr(f"{expr} - y[origin + step - 1] AS {name}")
                for name, expr in methods.items()
            ),
        )
    )
    score_exprs = [
        f"struct('{m}' AS method, avg(abs({m})) AS mae, sqrt(avg({m} * {m})) AS rmse)"
        for m in methods
    ]
    scored = errors.groupBy(*layout.keys).agg(
        F.expr(f"int(count(*) div {horizon}) AS n_origins"),
        F.expr(f"array({', '.join(score_exprs)}) AS scores"),
    )
    best_method = F.expr(
        f"filter(scores, s -> s.mae <= array_min(scores.mae) + {tie_tolerance})[0].method AS winner"
    )
    by_method = scored.select("*", best_method).select("*", inline("scores"))
    return by_method.select(
        *layout.keys,
        "method",
        "n_origins",
        "mae",
        "rmse",
        F.expr("method = winner AS best"),
    )
