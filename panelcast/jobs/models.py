"""Jobs that persist fitted models and reuse them for forecasting, to avoid repeating the order search every week."""

from pyspark.sql import DataFrame

from panelcast.layout import FORECAST_COLUMN, DEFAULT_HORIZON, Layout
from panelcast.operators import arima
from panelcast.operators.pooled import (
    pack_with_cumulative_sums,
    predict_pooled,
    train_pooled,
)
from panelcast.operators.series import average_per_date
from panelcast.sources.tables import write_table
from panelcast.sources.workspace import materialize


def save_models(
    panel: DataFrame, layout: Layout, path: str, min_rows: int = 10
) -> DataFrame:
    """Fit auto-ARIMA models, save them with their last training date (`trained_through`), and return the table."""
    fitted = arima.fit_models(panel, layout, min_rows=min_rows)
    return write_table(arima.model_table(fitted), path)


def forecast_from_models(
    panel: DataFrame, layout: Layout, path: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each series from its full history, including new weeks, using its saved model without refitting.

    Series without a saved model are still returned, with a null forecast and `basis` set to 'no_model'.
    """
    fitted = arima.attach_models(panel, layout, panel.sparkSession.read.parquet(path))
    predictions = arima.predict(fitted, layout, horizon)
    return predictions.select(
        *layout.keys, layout.date, "trained_through", FORECAST_COLUMN, "basis"
    )


def forecast_pooled(
    panel: DataFrame, layout: Layout, model_path: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Train a pooled regression across all series, save it, and forecast every series with the saved model."""
    series = materialize(
        pack_with_cumulative_sums(average_per_date(panel, layout), layout)
    )
    model = write_table(train_pooled(series, layout, horizon), model_path)
    return predict_pooled(series, layout, model, horizon)
