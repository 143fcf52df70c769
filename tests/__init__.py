"""Test suite for panelcast."""

import os

# Set before importing NumPy: multithreaded OpenBLAS can deadlock after a fork, and starting Spark forks.
os.environ["OPENBLAS_NUM_THREADS"] = "1"
