"""Forecasting queries."""
