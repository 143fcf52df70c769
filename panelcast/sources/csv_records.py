"""Read multiline CSV records in parallel, regardless of file size.

A line break ends a record if and only if an even number of quotes precede it. A first pass counts the quotes in each
file split to determine which splits start inside a quoted field. Each task then merges its own lines into records.
For the few records that cross a split boundary, only the affected splits are reread, and only the record fragments
are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    left,
    lit,
    octet_length,
    raise_error,
    replace,
    rtrim,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)

from panelcast.functions.csv_text import is_well_formed
from panelcast.sources.text_lines import prune_partitions, with_fixed_splits

_MALFORMED_QUOTE_MESSAGE = "has a quote that is never closed or stands inside an unquoted field; read it as single lines"


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each `record` with `is_header` flagging the first per file, or None if all records are single-line."""
    lines_df = _read_lines_with_splits(spark, path)
    has_quote_and_cr = col("line").contains('"') & rtrim("line", lit("\r")).contains(
        "\r"
    )
    counts = count_if("toggles").alias("toggles"), count_if(has_quote_and_cr).alias(
        "returns"
    )
    # Collecting one row per split is safe because the driver already holds the list of splits.
    by_split = lines_df.groupBy(
        "file", "start", "split", spark_partition_id().alias("partition")
    )
    split_stats = sorted(by_split.agg(*counts).collect())
    if not any(stats.toggles or stats.returns for stats in split_stats):
        return None
    continued = _find_cross_split_records(split_stats)
    lines_df = lines_df.drop("file")

    records_df = lines_df.mapInArrow(
        partial(_iter_complete_records, continued=continued),
        "record string, is_header boolean",
    )
    if continued:
        boundary_split_ids = {*continued, *continued.values()}
        boundary_df = lines_df.filter(
            expr(f"split IN ({', '.join(map(str, boundary_split_ids))})")
        )
        boundary_df = prune_partitions(
            boundary_df,
            {
                stats.partition
                for stats in split_stats
                if stats.split in boundary_split_ids
            },
        )
        fragments_df = boundary_df.mapInArrow(
            partial(_iter_record_fragments, continued=continued),
            "opened_in long, start long, text string, is_header boolean",
        )
        record = array_join(
            sort_array(collect_list(struct("start", "text")))["text"], "\n"
        )
        records_df = records_df.union(
            fragments_df.groupBy("opened_in")
            .agg(record, F.max("is_header"))
            .drop("opened_in")
        )

    text = rtrim(col("record"), lit("\r"))
    quote_error = raise_error(
        concat(lit(f"The CSV input {_MALFORMED_QUOTE_MESSAGE}: "), left(text, lit(200)))
    )
    validated_record = when(
        text.contains("\n") & ~is_well_formed(text), quote_error
    ).otherwise(text)
    return records_df.filter(trim(text) != "").select(
        validated_record.alias("record"), "is_header"
    )


def _read_lines_with_splits(spark: SparkSession, path: str) -> DataFrame:
    """Return lines with their split metadata and a `toggles` flag, set when an odd quote count flips the quote state."""
    file_path = col("_metadata.file_path")
    start_offset = col("_metadata.file_block_start")
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines_df = spark.read.text(path, lineSep="\n").select(
        xxhash64(file_path).alias("file"),
        start_offset.alias("start"),
        xxhash64(file_path, start_offset).alias("split"),
        (quote_count % 2 == 1).alias("toggles"),
        line.alias("line"),
    )
    return with_fixed_splits(lines_df)


def _find_cross_split_records(split_stats: list) -> dict[int, int]:
    """Map each split that starts mid-record to the split containing that record's first fragment."""
    continued = {}
    for _, file_splits in groupby(split_stats, lambda stats: stats.file):
        origin_split_id = None
        for stats in file_splits:
            in_quotes = origin_split_id is not None
            if in_quotes:
                continued[stats.split] = origin_split_id
            if stats.toggles:
                origin_split_id = (
                    stats.split if (stats.toggles + in_quotes) % 2 else None
                )
        if origin_split_id is not None:
            raise ValueError(f"A CSV file {_MALFORMED_QUOTE_MESSAGE}")
    return continued


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Slice batches at split boundaries and yield each slice keyed by its split ID and start offset."""
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            yield (int(split_ids[start]), batch["start"][start].as_py()), batch[
                start:end
            ]


def _merge_quoted_lines(
    runs: Iterator, in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Merge a split's lines at quoted line breaks. Yield string arrays and whether each ends at a record boundary."""
    pending_lines = pa.array([], pa.string())
    for _, batch in runs:
        quote_parity = (
            batch["toggles"].to_numpy(zero_copy_only=False).cumsum() + in_quotes
        ) % 2
        offsets = np.r_[
            0, np.flatnonzero(quote_parity == 0) + len(pending_lines) + 1
        ].astype(np.int32)
        lines = pa.concat_arrays([pending_lines, batch["line"].cast(pa.string())])
        in_quotes = quote_parity[-1]
        pending_lines = lines[offsets[-1] :]
        if len(offsets) > 1:
            yield pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"), True
    if len(pending_lines):
        yield pa.array(["\n".join(pending_lines.to_pylist())]), False


def _iter_complete_records(
    batches: Iterator[pa.RecordBatch], continued: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for (split_id, start_offset), runs in groupby(
        _slice_batches_by_split(batches), lambda run: run[0]
    ):
        for index, (merged_lines, is_terminated) in enumerate(
            _merge_quoted_lines(runs, split_id in continued)
        ):
            if is_terminated:
                records = merged_lines[index == 0 and split_id in continued :]
                is_header = np.arange(len(records)) < (index == start_offset == 0)
                yield pa.record_batch({"record": records, "is_header": is_header})


def _iter_record_fragments(
    batches: Iterator[pa.RecordBatch], continued: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for (split_id, start_offset), runs in groupby(
        _slice_batches_by_split(batches), lambda run: run[0]
    ):
        for index, (merged_lines, is_terminated) in enumerate(
            _merge_quoted_lines(runs, split_id in continued)
        ):
            is_continuation = index == 0 and split_id in continued
            if is_continuation or not is_terminated:
                fragment = {
                    "opened_in": continued[split_id] if is_continuation else split_id,
                    "start": start_offset,
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        fragment
                        | {
                            "text": merged_lines[0].as_py(),
                            "is_header": index == start_offset == 0,
                        }
                    ]
                )
