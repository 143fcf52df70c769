"""Grouped map execution of a user-defined function on each series."""

from collections.abc import Callable
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.layout import Layout
from panelcast.operators.series import spread


def apply_per_series(
    panel: DataFrame,
    layout: Layout,
    func: Callable[..., pd.DataFrame | None],
    schema: str,
    /,
    **context: Any,
) -> DataFrame:
    """Call `func(series, **context)` for each series and prepend the key columns to the result.

    `series` is a pandas DataFrame of the non-key columns, sorted by date. `context` passes parameters and helper
    functions to the executors. `func` returns any number of rows matching `schema`, or None. Exceptions are
    wrapped in an error identifying the series. Each series must fit in a task's memory, so aggregate the
    panel to one row per series and date first.
    """
    keys, date_column = list(layout.keys), layout.date
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def apply_to_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        try:
            result = func(
                table.drop_columns(keys)
                .sort_by(date_column)
                .to_pandas(use_threads=False),
                **context,
            )
            if result is None or len(result) == 0:
                columns = arrow_schema.empty_table().columns
            else:
                columns = [
                    pa.Array.from_pandas(result[field.name]).cast(field.type)
                    for field in arrow_schema
                ]
        except Exception as error:
            series_key = {column: value.as_py() for column, value in zip(keys, key)}
            raise RuntimeError(
                f"The series function failed on {series_key}: {error!r}"
            ) from error
        repeated_keys = [pa.repeat(value, len(columns[0])) for value in key]
        return pa.table([*repeated_keys, *columns], names=[*keys, *arrow_schema.names])

    output_schema = StructType([*(panel.schema[key] for key in keys), *result_schema])
    return (
        spread(panel, keys).groupBy(*keys).applyInArrow(apply_to_group, output_schema)
    )
