"""NumPy kernels for the steps that Spark SQL cannot express: recursions and numerical optimization.

Every function is vectorized over a block of series. The first axis is the series, the last is time or
lag, and shorter series are zero-padded. Rows are processed independently, so results do not
depend on how Spark batches the series.
"""
