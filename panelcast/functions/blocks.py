"""Calling NumPy code on packed series, many at a time.

A weekly series has only a few hundred values, so handling one per call would spend its time in the
interpreter. Series of similar length are stacked into padded arrays instead.
"""

from collections.abc import Callable, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelcast.functions.frames import keys_to_json
from panelcast.functions.memory import release_memory
from panelcast.kernels.toeplitz import fft_size

# Time steps per block. It bounds a task's working memory and keeps the arrays near the CPU cache.
BLOCK_STEPS = 32768
# A step of a series with unknown weeks counts this many times, since its design can hold a column for every season.
GAP_WEIGHT = 8


def apply_block_kernel(
    kernel: Callable[..., dict],
    inputs: Sequence[str],
    returns: str,
    where: Column | None = None,
    named_by: Sequence[str] = (),
    block_steps: int = BLOCK_STEPS,
    **options,
) -> Column:
    """Return the struct column that `kernel(block, **options)` computes; null where `where` is not true.

    `inputs` are column names or aliased SQL expressions. The block has an array attribute for each, with
    lists padded by zeros, and `n`, the lengths of the first. The kernel gives one array per field of
    `returns`; a pair (array, lengths) cuts each row to its own length. If the kernel fails, the error gives
    the `named_by` columns of the row at fault.
    """
    schema = StructType.fromDDL(returns)
    arrow_type = to_arrow_type(schema)

    def compute(rows: pa.StructArray) -> dict:
        block = {
            field.name: _to_padded_array(values)
            for field, values in zip(rows.type, rows.flatten())
        }
        try:
            with np.errstate(all="ignore"):
                return kernel(
                    SimpleNamespace(n=_list_lengths(rows.field(0)), **block), **options
                )
        except (ArithmeticError, IndexError, ValueError) as error:
            if len(rows) == 1:
                raise RuntimeError(
                    f"The series {block['name'][0]} cannot be computed: {error}"
                ) from error
            for row in range(len(rows)):
                compute(rows.take([row]))
            raise

    def run(batch: pa.Array) -> pa.Array:
        parts = [pa.nulls(1, arrow_type)]
        places = np.zeros(len(batch), np.int64)
        done = 1
        for rows in _iter_block_indices(batch, block_steps):
            result = compute(batch.take(rows))
            fields = [_to_arrow(result[field.name], field.type) for field in arrow_type]
            parts.append(pa.StructArray.from_arrays(fields, fields=list(arrow_type)))
            places[rows] = done + np.arange(len(rows))
            done += len(rows)
        # A task has one worker per stage, and most of the time all but one of them wait.
        release_memory()
        return pa.concat_arrays(parts).take(places)

    run.__name__ = kernel.__name__.lstrip("_")
    argument = expr(f"struct({', '.join(inputs)})").withField(
        "name", keys_to_json(named_by)
    )
    argument = argument if where is None else when(where, argument)
    # The kernels are deterministic; saying otherwise keeps the optimiser from copying the call into filters.
    return arrow_udf(run, schema).asNondeterministic()(argument)


def expand_struct(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a `blockwise` result as columns of their own.

    Records are unpacked at once because Spark 4.1 can lose columns when it prunes nested fields below a generator.
    """
    return rows.withColumn("_record", record).select(*rows.columns, "_record.*")


def _iter_block_indices(batch: pa.StructArray, block_steps: int):
    """Yield the positions of rows that have a similar length, and that all have unknown weeks or all have none."""
    rows = np.flatnonzero(batch.is_valid().to_numpy(zero_copy_only=False))
    lengths = _list_lengths(batch.field(0))
    gaps = (
        _list_lengths(batch.field("gaps"))
        if "gaps" in batch.type.names
        else np.zeros_like(lengths)
    )
    groups = {}
    for row in rows:
        groups.setdefault((fft_size(lengths[row]), gaps[row] > 0), []).append(row)
    for (width, has_gaps), members in groups.items():
        steps = len(members) * width * (GAP_WEIGHT if has_gaps else 1)
        yield from np.array_split(
            np.array(members), min(len(members), -(-steps // block_steps))
        )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _to_padded_array(values: pa.Array) -> np.ndarray:
    if not pa.types.is_list(values.type):
        return values.to_numpy(zero_copy_only=False)
    lengths = _list_lengths(values)
    items = _to_padded_array(values.flatten())
    padded = np.zeros(
        (len(values), lengths.max(initial=0), *items.shape[1:]), items.dtype
    )
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = items
    return padded


def _to_arrow(result, arrow_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(arrow_type):
        return pa.array(result, arrow_type)
    values, lengths = (
        result
        if isinstance(result, tuple)
        else (result, np.full(len(result), result.shape[1]))
    )
    items = _to_arrow(
        values[np.arange(values.shape[1]) < lengths[:, None]], arrow_type.value_type
    )
    return pa.ListArray.from_arrays(
        np.r_[0, lengths.cumsum()].astype(np.int32), items, type=arrow_type
    )
