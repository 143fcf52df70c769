"""Diagnostic queries to run on series before model fitting."""
