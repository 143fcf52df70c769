"""Pooled regression across all series, to forecast those whose data is too short or poor for a per-series model.

The model predicts the deviation from a series' recent level `step` periods ahead, with one set of weights
per step. Every feature is linear in the series and there is no intercept, so forecasts scale with the
data. Training samples are generated and reduced to cross products within each partition, so only one row
per step and task is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, greatest, stddev_pop

from panelcast.functions.arrays import solve_normal_equations, lower_triangle
from panelcast.layout import FORECAST_COLUMN, DEFAULT_HORIZON, Layout
from panelcast.operators.series import (
    explode_forecast_steps,
    collect_sorted_by_date,
    spread,
    step_date,
)

LEVEL_WINDOW_WEEKS = 13
DAYS_PER_YEAR = 365.25
# Lower bound on a series' scale as a fraction of its level, so that a near-constant series is not overweighted.
MIN_VARIATION = 0.05
# The ridge penalty has the weight of one training sample. It keeps a coefficient at 0 when a small panel has no signal for it.
RIDGE_PENALTY = 1.0


def pack_with_cumulative_sums(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per series with its `dates`, cumulative `sums` starting at 0, and the `scale` of its variation."""
    cumulative = spread(panel, layout.keys).withColumn(
        "sum", F.sum(layout.target).over(layout.so_far())
    )
    scale = greatest(
        stddev_pop(layout.target), MIN_VARIATION * avg(F.abs(layout.target))
    )
    series = cumulative.groupBy(*layout.keys).agg(
        collect_sorted_by_date(layout, "sum").alias("weeks"), scale.alias("scale")
    )
    return series.select(
        *layout.keys,
        "scale",
        F.expr("weeks.date AS dates"),
        F.expr("array(0d) || weeks.sum AS sums"),
    )


def train_pooled(
    series: DataFrame, layout: Layout, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Fit the model on every forecast origin and step of the `pack_with_cumulative_sums` output.

    Returns one row per `step` with one weight per feature. Each series is normalized by its scale so that large
    or volatile series do not dominate the fit.
    """
    features = _build_feature_expressions(layout.period)
    samples = (
        series.filter("scale > 0 AND size(dates) > 1")
        .selectExpr("*", "explode(sequence(1, size(dates) - 1)) AS origin")
        .selectExpr("*", *_build_origin_expressions())
        .selectExpr(
            "*", f"explode(sequence(1, least({horizon}, size(dates) - origin))) AS step"
        )
    )
    variables = {
        **features,
        "outcome": f"{_rolling_mean_sql('origin + step', 1)} - level",
    }
    scaled = samples.selectExpr(
        "step", *(f"({expr}) / scale AS {name}" for name, expr in variables.items())
    )
    products_sql = lower_triangle(
        list(variables),
        lambda a, b: f"sum({a} * {b}) + {RIDGE_PENALTY if a == b else 0.0}d",
    )
    products = scaled.groupBy("step").agg(F.expr(products_sql).alias("products"))
    solved = products.selectExpr(
        "step", f"element_at({solve_normal_equations('products')}.swept, -1) AS weights"
    )
    return solved.selectExpr(
        "step", *(f"weights[{i}] AS {name}" for i, name in enumerate(features))
    )


def predict_pooled(
    series: DataFrame, layout: Layout, model: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast `pack_with_cumulative_sums` rows with a trained model. Unseen steps fall back to the recent level."""
    origins = series.selectExpr(
        "*", "size(dates) AS origin", "element_at(dates, -1) AS last_date"
    )
    steps = origins.selectExpr("*", *_build_origin_expressions()).select(
        "*", explode_forecast_steps(horizon)
    )
    weights = model.filter(col("step").between(1, horizon))
    effects = " + ".join(
        f"{name} * ({expr})"
        for name, expr in _build_feature_expressions(layout.period).items()
    )
    # The model has one row per step, so the horizon bounds the broadcast size.
    return steps.join(broadcast(weights), "step", "left").select(
        *layout.keys,
        step_date().alias(layout.date),
        F.expr(f"level + coalesce({effects}, 0d)").alias(FORECAST_COLUMN),
    )


def _rolling_mean_sql(end: str, window_size: int | str) -> str:
    """Return SQL for the mean of up to `window_size` values ending at position `end`, using the cumulative sums."""
    return f"(sums[{end}] - sums[greatest({end} - {window_size}, 0)]) / least({end}, {window_size})"


def _build_origin_expressions() -> list[str]:
    phase = f"2 * pi() * unix_date(dates[origin - 1]) / {DAYS_PER_YEAR}d"
    return [
        f"{_rolling_mean_sql('origin', LEVEL_WINDOW_WEEKS)} AS level",
        f"{phase} AS phase",
    ]


def _build_feature_expressions(period: int) -> dict[str, str]:
    def seasonal_deviation_sql(cycles: int, half_window: int) -> str:
        lagged_origin = f"origin - {cycles * period}"
        target_mean = _rolling_mean_sql(
            f"least({lagged_origin} + step + {half_window}, origin)",
            2 * half_window + 1,
        )
        return f"if({lagged_origin} > 0, {target_mean} - {_rolling_mean_sql(lagged_origin, LEVEL_WINDOW_WEEKS)}, 0d)"

    target_phase = f"phase + step * 14 * pi() / {DAYS_PER_YEAR}d"
    return {
        "last_value": f"{_rolling_mean_sql('origin', 1)} - level",
        "last_month": f"{_rolling_mean_sql('origin', 4)} - level",
        "last_cycle": f"{_rolling_mean_sql('origin', period)} - level",
        "week_a_cycle_ago": seasonal_deviation_sql(cycles=1, half_window=0),
        "weeks_a_cycle_ago": seasonal_deviation_sql(cycles=1, half_window=2),
        "weeks_two_cycles_ago": seasonal_deviation_sql(cycles=2, half_window=1),
        "year_sine": f"level * (sin({target_phase}) - sin(phase))",
        "year_cosine": f"level * (cos({target_phase}) - cos(phase))",
    }
