"""Imputation and forecasting for series with gaps, treating missing weeks as unobserved rather than 0."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, inline

from panelcast.functions.dates import calendar_parts, truncate_to_week
from panelcast.functions.numbers import weighted_sum
from panelcast.layout import CALENDAR_COLUMNS, FORECAST_COLUMN, DEFAULT_HORIZON, Layout
from panelcast.operators.arima.fitting import fit_models
from panelcast.operators.arima.prediction import with_projection
from panelcast.operators.series import average_per_date, spread
from panelcast.operators.weekly import fill_missing_weeks


def estimate_missing_weeks(
    panel: DataFrame,
    layout: Layout,
    horizon: int = DEFAULT_HORIZON,
    min_observed: int = 20,
) -> DataFrame:
    """Impute the missing weeks within each series (`kind` 'gap') and forecast the weeks after it (`kind` 'future').

    Series with at least `min_observed` observed weeks get a regression on calendar features with auto-ARIMA errors.
    The fit uses the exact likelihood of the observed weeks only, and each estimate is conditioned on observations
    both before and after it. The cost of a gap is linear in its length, however long it is.
    """
    observed_df = average_per_date(
        panel.withColumn(layout.date, truncate_to_week(col(layout.date))), layout
    )
    with_counts_df = spread(observed_df, layout.keys).withColumn(
        "_known", count("*").over(layout.whole_series())
    )
    eligible_df = (
        with_counts_df.filter(col("_known") >= min_observed)
        .drop("_known")
        .withColumnRenamed(layout.date, "date")
    )
    weekly_df = fill_missing_weeks(eligible_df, layout.keys).withColumnRenamed(
        "date", layout.date
    )
    layout = layout.with_regressors(*CALENDAR_COLUMNS)
    fitted_df = fit_models(weekly_df.withColumns(calendar_parts(layout.date)), layout)

    gaps_sql = "transform(series_gaps, (t, i) -> struct('gap' AS kind, series_dates[t - 1] AS at, gap_errors[i] AS error))"
    future_week_sql = "struct('future' AS kind, last_date + 7 * step AS at, future_errors[step - 1] AS error)"
    future_sql = f"transform(sequence(1, {horizon}), step -> {future_week_sql})"
    unobserved_df = with_projection(fitted_df, layout, horizon).select(
        *layout.keys,
        "beta",
        "last_value",
        inline(expr(f"concat({gaps_sql}, {future_sql})")),
    )
    estimate = coalesce(
        col("error") + weighted_sum(col("beta"), CALENDAR_COLUMNS), "last_value"
    )
    features_df = unobserved_df.withColumns(
        {layout.date: col("at"), **calendar_parts("at")}
    )
    return features_df.select(
        *layout.keys, layout.date, "kind", estimate.alias(FORECAST_COLUMN)
    )
