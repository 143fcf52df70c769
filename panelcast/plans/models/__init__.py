"""Queries that fit, validate and score models."""
