"""Queries over CSV invoice exports."""
