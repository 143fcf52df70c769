"""Substring deduplication: remove every passage that occurs earlier in the corpus.

Every sliding window of a fixed number of words gets a Karp-Rabin hash. Windows are shuffled by hash, all occurrences
but the earliest are marked as duplicates, and overlapping duplicates are merged into maximal intervals and removed.

Two optimisations limit shuffle size and skew. Each batch of documents is deduplicated map-side, so even a passage in
a third of all documents sends only one occurrence per batch to its hash buckets. Windows are also shuffled as packed
arrays, at about ten bytes each, instead of as individual rows.

A second, independent hash assigns each window to a bucket, and the bucket count grows with the corpus. The count is
capped, because spreading a batch over millions of buckets would leave one window per array. Above about 70 GB, an
extra shuffle combines the arrays of many batches and splits each bucket into shards. A task therefore processes about
a million windows at any scale. The hash collision probability per window is below 1e-12 at 70 GB, and below 1e-9 at
100 TB.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    map_text_batches,
    parent_indices,
    concat_ranges,
    run_start_mask,
    rebatch_by_text_bytes,
)
from panelcast.llm.words import RunningHash, mix64, split_on_whitespace

WINDOW_WORDS = 20
# Bytes of text that a task deduplicates together, and bytes that it hashes per batch.
BUCKET_BYTES = 8 << 20
_SLICE_BYTES = 4 << 20
# Maximum number of buckets a batch is partitioned into, which leaves about 75 windows per packed row.
FAN_OUT = 8192

_POSITION_DTYPE = np.dtype([("doc_step", "<i8"), ("start", "<i4")])
_PACKED_WINDOWS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "sender": pa.int64(),
        "size": pa.int32(),
        "hashes": pa.binary(),
        "places": pa.binary(),
    }
)
_INTERVALS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the same text or under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. Returns one row per input row: `doc_id`,
    `n_words`, `n_removed`, the `removed` word intervals (end-exclusive) and the remaining `text`, with its
    whitespace preserved.

    Null text has no words and stays null. Rows with a null id are excluded from matching and keep their text. Rows
    that share an id are treated as one document: identical rows do not count as duplicates of each other, and the
    same intervals are removed from every row with that id.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    annotated = docs.join(
        find_removal_intervals(docs, window, bucket_bytes, fan_out), "doc_id", "left"
    )
    return map_text_batches(
        annotated,
        _remove_intervals,
        f"doc_id long, n_words long, n_removed long, removed {_INTERVALS_TYPE}, text string",
    )


def find_removal_intervals(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `doc_id` and the maximal `removed` intervals for each document that contains a duplicate window."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    docs = docs.select(col("doc_id").cast("long"), "text").dropna()
    num_groups = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // bucket_bytes + 1
    buckets = min(num_groups, fan_out)
    shards_per_bucket = -(-num_groups // fan_out)
    # Sorting also makes task retries deterministic: a retry builds the same batches and partitions them identically.
    docs = docs.sortWithinPartitions("doc_id", "text")
    windows = map_text_batches(
        docs,
        partial(_partition_windows_by_hash, window=window, buckets=buckets),
        from_arrow_schema(_PACKED_WINDOWS_SCHEMA),
    )

    def find_duplicates(packed_windows: pa.Table) -> pa.Table:
        return _find_duplicate_windows(packed_windows, buckets)

    def merge_duplicates(packed_windows: pa.Table) -> pa.Table:
        return _merge_intervals(packed_windows, window)

    duplicates = _group_into_shards(windows, shards_per_bucket).applyInArrow(
        find_duplicates, windows.schema
    )
    return _group_into_shards(duplicates, shards_per_bucket).applyInArrow(
        merge_duplicates, f"doc_id long, removed {_INTERVALS_TYPE}"
    )


def _group_into_shards(
    packed_windows: DataFrame, shards_per_bucket: int
) -> GroupedData:
    """Group each bucket's windows into shards, keyed by document for known duplicates and by hash otherwise.

    A bucket's packed rows are first salted into `shards_per_bucket` shard-sized groups, and each group is then
    repartitioned by shard.
    """
    if shards_per_bucket == 1:
        return packed_windows.groupBy("bucket")

    def reshard_group(group: pa.Table) -> pa.Table:
        doc_ids, starts, is_duplicate, hashes = _unpack_windows(group)
        # Rehash the key so that the shard is independent of the bucket, which the document id already determined.
        shard_ids = _hash_to_bucket(
            mix64(np.where(is_duplicate, doc_ids.view(np.uint64), hashes)),
            shards_per_bucket,
        )
        sharded = pa.table(
            _pack_windows(shard_ids, doc_ids, starts, is_duplicate, hashes)
        )
        return sharded.set_column(
            0,
            "bucket",
            pa.array(
                sharded["bucket"].to_numpy()
                + group["bucket"][0].as_py() * shards_per_bucket
            ),
        )

    salted_groups = packed_windows.withColumn(
        "lot", pmod(xxhash64("bucket", "sender"), lit(shards_per_bucket))
    ).groupBy("bucket", "lot")
    return salted_groups.applyInArrow(reshard_group, packed_windows.schema).groupBy(
        "bucket"
    )


def _partition_windows_by_hash(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's first occurrences by hash. The rest are known duplicates, partitioned by document."""
    for docs in rebatch_by_text_bytes(batches, _SLICE_BYTES):
        text_codes = docs["text"].dictionary_encode().indices.to_numpy()
        docs = docs.filter(run_start_mask(docs["doc_id"].to_numpy(), text_codes))
        words = split_on_whitespace(docs["text"])
        flat_starts, offsets = words.windows(window)
        row_idx = parent_indices(offsets)
        doc_ids = docs["doc_id"].to_numpy()[row_idx]
        starts = flat_starts - words.bounds[row_idx]
        hashes, partition_hashes = (
            RunningHash(words.hashes(seed)).of(flat_starts, window) for seed in (0, 1)
        )
        is_duplicate = pd.Index(hashes).duplicated()
        bucket_ids = _hash_to_bucket(
            np.where(is_duplicate, doc_ids.view(np.uint64), partition_hashes), buckets
        )
        yield _pack_windows(bucket_ids, doc_ids, starts, is_duplicate, hashes)


def _find_duplicate_windows(packed_windows: pa.Table, buckets: int) -> pa.Table:
    """Return all but the earliest occurrence of each window in one bucket, repartitioned by document."""
    doc_ids, starts, is_duplicate, hashes = _unpack_windows(packed_windows)
    hashed_idx = np.flatnonzero(~is_duplicate)
    group_ids, _ = pd.factorize(hashes[hashed_idx])
    match_idx = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    match_idx = match_idx[
        np.lexsort(
            (
                starts[hashed_idx[match_idx]],
                doc_ids[hashed_idx[match_idx]],
                group_ids[match_idx],
            )
        )
    ]

    is_group_start = run_start_mask(group_ids[match_idx])
    match_idx = hashed_idx[match_idx]
    first_idx = match_idx[is_group_start][is_group_start.cumsum() - 1]
    is_duplicate[match_idx] = (doc_ids[match_idx] != doc_ids[first_idx]) | (
        starts[match_idx] != starts[first_idx]
    )
    doc_ids = doc_ids[is_duplicate]
    starts = starts[is_duplicate]
    duplicate_flags = is_duplicate[is_duplicate]
    bucket_ids = _hash_to_bucket(doc_ids.view(np.uint64), buckets)
    return pa.table(
        _pack_windows(
            bucket_ids, doc_ids, starts, duplicate_flags, np.empty(0, np.uint64)
        )
    )


def _merge_intervals(packed_windows: pa.Table, window: int) -> pa.Table:
    """Merge overlapping or adjacent duplicate windows into intervals for each document in one bucket."""
    doc_ids, starts = _window_positions(packed_windows)
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    is_interval_start = run_start_mask(doc_ids) | (np.diff(starts, prepend=0) > window)
    intervals = pa.StructArray.from_arrays(
        [starts[is_interval_start], starts[np.roll(is_interval_start, -1)] + window],
        ["start", "end"],
    )
    doc_offsets = np.flatnonzero(run_start_mask(doc_ids[is_interval_start]))
    removed = to_list_array(intervals, np.append(doc_offsets, len(intervals)))
    return pa.table(
        {"doc_id": doc_ids[is_interval_start][doc_offsets], "removed": removed}
    )


def _hash_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % buckets).astype(np.min_scalar_type(2 * buckets))


def _pack_windows(
    bucket_ids: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    is_duplicate: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Pack windows into one row per bucket: first those with `hashes`, then the known duplicates, which need no hash.

    `sender` distinguishes rows from different calls. It is independent of window order, which is nondeterministic
    after a shuffle, so a retried task sends its rows to the same salted groups.
    """
    order = np.argsort(2 * bucket_ids + is_duplicate, kind="stable")
    sender = int((doc_ids + starts).sum())
    rows = [
        {
            "bucket": int(bucket_ids[indices[0]]),
            "sender": sender,
            "size": len(indices),
            "hashes": hashes[indices[~is_duplicate[indices]]].tobytes(),
            "places": _compress_positions(doc_ids[indices], starts[indices]),
        }
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(bucket_ids[order]))
        )[1:]
    ]
    return pa.RecordBatch.from_pylist(rows, _PACKED_WINDOWS_SCHEMA)


def _unpack_windows(
    packed_windows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Invert `_pack_windows`: return each window's document id, start, duplicate flag and hash (0 if flagged)."""
    doc_ids, starts = _window_positions(packed_windows)
    hash_bytes, offsets = flatten_bytes(packed_windows["hashes"].combine_chunks())
    is_duplicate = np.ones(len(starts), bool)
    hashes = np.zeros(len(starts), np.uint64)
    hashed_idx = concat_ranges(
        lengths_to_offsets(packed_windows["size"].to_numpy())[:-1],
        np.diff(offsets) // hashes.itemsize,
    )
    is_duplicate[hashed_idx], hashes[hashed_idx] = False, hash_bytes.view(np.uint64)
    return doc_ids, starts, is_duplicate, hashes


def _window_positions(packed_windows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id and start offset of every packed window."""
    doc_ids, starts = zip(
        *map(
            _decompress_positions,
            packed_windows["places"].to_pylist(),
            packed_windows["size"].to_pylist(),
        )
    )
    return np.concatenate(doc_ids), np.concatenate(starts)


def _compress_positions(doc_ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Delta-encode document ids and compress the positions, byte-shuffled so that small values form runs of zeros."""
    positions = np.empty(len(starts), _POSITION_DTYPE)
    positions["doc_step"], positions["start"] = doc_ids, starts
    positions["doc_step"][1:] -= doc_ids[:-1]
    return pa.compress(
        positions.view(np.uint8).reshape(-1, _POSITION_DTYPE.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_positions(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(packed, size * _POSITION_DTYPE.itemsize, "zstd"), np.uint8
    )
    positions = (
        byte_planes.reshape(_POSITION_DTYPE.itemsize, size)
        .T.copy()
        .view(_POSITION_DTYPE)
        .ravel()
    )
    return positions["doc_step"].cumsum(), positions["start"]


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the words in the `removed` intervals from each text, along with their trailing whitespace."""
    for docs in rebatch_by_text_bytes(batches):
        words = split_on_whitespace(docs["text"])
        offsets = lengths_to_offsets(
            docs["removed"].value_lengths().fill_null(0).to_numpy()
        )
        intervals, row_idx = docs["removed"].flatten(), parent_indices(offsets)
        start, end = (
            words.bounds[row_idx] + np.minimum(bound, words.counts[row_idx])
            for bound in intervals.flatten()
        )
        padding_idx = words.text_bounds[1:] - 1
        word_starts = np.append(words.starts, len(words.data))
        start_byte, end_byte = (
            np.minimum(word_starts[word_idx], padding_idx[row_idx])
            for word_idx in (start, end)
        )

        keep_mask = np.ones(len(words.data), bool)
        keep_mask[padding_idx] = keep_mask[
            concat_ranges(start_byte, end_byte - start_byte)
        ] = False
        lengths = (
            np.diff(words.text_bounds)
            - 1
            - np.diff(lengths_to_offsets(end_byte - start_byte)[offsets])
        )
        remaining_text = to_binary_array(
            words.data[keep_mask], lengths_to_offsets(lengths)
        ).view(pa.string())
        null_mask = docs["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(end - start)[offsets]),
                "removed": to_list_array(intervals, offsets),
                "text": remaining_text.take(
                    pa.array(np.arange(len(docs)), mask=null_mask)
                ),
            }
        )
