"""Numeric helpers for exact currency arithmetic and missing-value handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

DOLLAR_AMOUNT_LIMIT = 1e11
# Differences between series values within this tolerance are treated as rounding error.
CONSTANT_TOLERANCE = 0.001


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite; null, NaN and infinities return false. Spark sorts NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_to_cents(dollars: Column) -> Column:
    """Round to the nearest cent to remove floating-point error."""
    return rint(dollars * 100) / 100


def sum_money(dollars: Column | str) -> Column:
    """Sum whole-cent amounts exactly, regardless of order. Null and non-finite amounts count as 0.

    Summing whole cents as doubles is exact as long as a double can represent individual cents. It is
    several times cheaper than a decimal sum and cannot overflow. Implausibly large amounts are summed
    separately, so a mistyped amount and its refund cancel out without losing precision in the other amounts.
    """
    dollars = col(dollars) if isinstance(dollars, str) else dollars
    is_within_limit = F.abs(dollars) < DOLLAR_AMOUNT_LIMIT
    cents = F.sum(when(is_within_limit, rint(dollars * 100)))
    outlier_cents = F.sum(when(~is_within_limit, rint(finite_or_null(dollars) * 100)))
    return (null_to_zero(cents) + null_to_zero(outlier_cents)) / 100


def is_constant(value: Column | str) -> Column:
    """Return an aggregate that is true if a group has at most one distinct non-null value."""
    return F.min(value).eqNullSafe(F.max(value))


def weighted_sum(weights: Column, col_names: tuple[str, ...]) -> Column:
    """Return the dot product of the `weights` array and the named columns."""
    return sum(
        (weights[i] * col(col_name) for i, col_name in enumerate(col_names)), lit(0.0)
    )
