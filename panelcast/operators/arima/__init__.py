"""Regression with seasonal ARIMA errors, one model per series.

Fitting is a pipeline of DataFrame stages:

1. `operators.packing` packs each series into one row, and `operators.stationarity` selects differencing orders in SQL.
2. `search` adds two candidate models to that row as columns.
3. `fitting` estimates each candidate by exact maximum likelihood and selects the one with the lowest AICc.
4. `prediction` forecasts the ARIMA errors and adds the regressor effects for each week.
"""

from panelcast.operators.arima.fitting import attach_models, fit_models, model_table
from panelcast.operators.arima.pinned import Orders
from panelcast.operators.arima.prediction import forecast, predict, with_intervals

__all__ = [
    "Orders",
    "attach_models",
    "fit_models",
    "forecast",
    "model_table",
    "predict",
    "with_intervals",
]
