"""Queries that audit raw records and aggregate them into weekly panels."""
