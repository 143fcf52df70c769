"""Rolling-origin backtesting of auto-ARIMA forecasts on historical weeks."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence, size

from panelcast.layout import FORECAST_COLUMN, DEFAULT_HORIZON, NOISE_COLUMN, Layout
from panelcast.operators.arima.fitting import fit_models
from panelcast.operators.arima.prediction import predict
from panelcast.operators.series import require_horizon, spread


def with_age(panel: DataFrame, layout: Layout) -> DataFrame:
    """Add an `age` column with the number of later rows in the same series."""
    date_desc_window = layout.all_rows().orderBy(desc(layout.date))
    return spread(panel, layout.keys).withColumn(
        "age", row_number().over(date_desc_window) - 1
    )


def backtest(
    panel: DataFrame,
    layout: Layout,
    n_folds: int = 3,
    horizon: int = DEFAULT_HORIZON,
    min_rows: int = 20,
) -> DataFrame:
    """Return the forecast, `actual` value and `naive` baseline for each series, `fold` and `step`.

    Fold f holds out the last f horizons and selects and fits its own model if at least `min_rows` rows remain. Folds
    are treated as separate series, so they are fitted in parallel. Test rows supply the forecast's regressors,
    except for the noise column, which would leak whether the week had sales.
    """
    folds_df = with_age(panel, layout).withColumn(
        "fold", explode(sequence(lit(1), lit(n_folds)))
    )
    folds_df = folds_df.withColumn(
        "step", col("fold") * require_horizon(horizon) - col("age")
    )
    fold_layout = replace(layout, keys=(*layout.keys, "fold"))
    future_regressors = [name for name in layout.regressors if name != NOISE_COLUMN]
    test_df = folds_df.filter(col("step").between(1, horizon)).select(
        *fold_layout.keys,
        "step",
        layout.date,
        *future_regressors,
        col(layout.target).alias("actual")
    )
    fitted_df = fit_models(
        folds_df.filter("step < 1"), fold_layout, min_rows=min_rows
    ).filter(size("series_y") >= min_rows)
    forecast_df = predict(
        fitted_df, fold_layout, horizon, future=test_df
    ).withColumnRenamed("last_value", "naive")
    return forecast_df.select(
        *fold_layout.keys, "step", layout.date, "actual", "naive", FORECAST_COLUMN
    )
