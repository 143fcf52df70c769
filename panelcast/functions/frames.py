"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lit,
    struct,
    to_json,
    unix_date,
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each join key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def keys_to_json(keys: Sequence[str]) -> Column:
    """Return a row's keys as JSON, for error messages."""
    return to_json(struct(*keys), {"ignoreNullFields": "false"})


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add an expensive column that is evaluated only once per row, regardless of downstream use.

    Spark inlines projected expressions into downstream filters and lambdas, where they are re-evaluated, possibly
    once per array element. Generator output is not inlined, so the expression is wrapped in a single-row explode.
    """
    return rows.select("*", explode(array(expr)).alias(col_name))


def collect_first_row_dates(rows: DataFrame, *col_names: str) -> list[Column]:
    """Collect dates from the first row as literals for predicate pushdown. Return nulls if there are no rows."""
    first_row = rows.limit(1).select(*map(unix_date, col_names)).first() or [
        None
    ] * len(col_names)
    return [date_from_unix_date(lit(epoch_day)) for epoch_day in first_row]


def collect_max_date(rows: DataFrame, col_name: str) -> Column:
    """Collect the maximum value of a date column as a literal."""
    return collect_first_row_dates(rows.agg(F.max(col_name).alias(col_name)), col_name)[
        0
    ]


def collect_distinct_dates(rows: DataFrame) -> Column:
    """Collect the distinct `date` values as an array literal. Its size is bounded by the date range."""
    return F.expr(f"array({_collect_date_literals(rows)})").cast("array<date>")


def build_date_filter(rows: DataFrame) -> Column:
    """Collect the distinct `date` values and return an IN predicate that can be pushed down to scans."""
    return F.expr(f"date IN ({_collect_date_literals(rows) or 'NULL'})")


def _collect_date_literals(rows: DataFrame) -> str:
    epoch_days = rows.select(unix_date("date")).distinct().dropna().collect()
    return ", ".join(
        f"date_from_unix_date({epoch_day})" for (epoch_day,) in sorted(epoch_days)
    )


def among_buckets_of(rows: DataFrame, key: str, n_buckets: int = 2**16) -> Column:
    """Return a non-null predicate that matches any `key` sharing a hash bucket with a key in `rows`.

    Only bucket IDs are collected to the driver, so the predicate stays small regardless of key cardinality.
    """
    bucket_expr = f"pmod(xxhash64({key}), {n_buckets})"
    bucket_ids = ", ".join(
        str(bucket_id)
        for (bucket_id,) in sorted(rows.selectExpr(bucket_expr).distinct().collect())
    )
    return F.expr(f"{bucket_expr} IN ({bucket_ids})") if bucket_ids else lit(False)


def filter_to_load_range(
    table_df: DataFrame, batch_df: DataFrame, col_name: str
) -> DataFrame:
    """Filter a table to an incoming batch's min/max range of `col_name`, using literals for predicate pushdown."""
    min_value, max_value = batch_df.agg(F.min(col_name), F.max(col_name)).first()
    return table_df.filter(col(col_name).between(lit(min_value), lit(max_value)))
