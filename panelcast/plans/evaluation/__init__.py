"""Queries that backtest, score and publish forecasts."""
