"""Memory-bounded Arrow batch processing and ragged array utilities.

Ragged arrays are stored as flat values plus `offsets`: list i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from panelcast.functions.memory import release_memory
from panelcast.session import limit_arrow_batch_size

# Bytes of text per slice. Arrays derived from a slice use roughly 10-40x as much memory.
SLICE_BYTES = 1 << 19
# By default Spark allows batches of up to 64 MB, and the executor and its Python worker hold several copies.
BATCH_BYTES = 480 << 10
# Per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total cost fits `budget`. An oversized item gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_texts_by_bytes(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices of about `budget` bytes. Individual texts are never split."""
    return split_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, budget
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split or coalesce batches so that the `text` column of each holds about `budget` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for span in split_texts_by_bytes(batch["text"], budget):
            if buffer and buffered_bytes + batch[span].nbytes > budget:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[span])
            buffered_bytes += buffer[-1].nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_text_batches(
    docs: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with batches of `BATCH_BYTES`, unless the session configures a different size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            batch_rows = max(len(result) * BATCH_BYTES // (result.nbytes + 1), 1)
            yield from (
                result[start : start + batch_rows]
                for start in range(0, len(result), batch_rows)
            )
        release_memory()

    limit_arrow_batch_size(docs.sparkSession, BATCH_BYTES)
    return docs.mapInArrow(map_partition, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a text column. It receives valid UTF-8, with nulls as empty strings."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[span]) for span in split_texts_by_bytes(texts)]
            )
        release_memory()

    limit_arrow_batch_size(SparkSession.active(), BATCH_BYTES)
    # The UDF is deterministic, but marking it nondeterministic stops the optimiser from duplicating it in filters.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8, so that Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row in each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flatten_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
