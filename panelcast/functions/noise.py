"""Deterministic, hash-based random numbers that are reproducible across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def fingerprint(*cols: Column) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's built-in hash, is sensitive to null positions."""
    return xxhash64(*cols, *(col.isNull() for col in cols))


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """Return a uniform sample in [0, 1) determined by `seed` and `cols`. With no columns, all rows get the same value.

    Columns passed by name are hashed as strings, so a key gets the same value regardless of its integer width.
    """
    cols = [F.col(col).cast("string") if isinstance(col, str) else col for col in cols]
    return shiftrightunsigned(fingerprint(lit(seed).cast("long"), *cols), 11) / float(
        2**53
    )
