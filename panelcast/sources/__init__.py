"""Utilities for reading inputs, writing outputs and persisting state on shared storage."""
