"""Named queries over a directory of tables. Each is a function of (spark, data_dir) that returns a DataFrame.

Queries that wrap a job run it and write its outputs to a new directory on shared storage. Queries that can be
expressed in SQL have a DuckDB reference implementation alongside them in <query>.sql, and the tests compare the two.
"""
