"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are tokenized and split into chunks that fit in a sequence. Only the histogram of chunk lengths is collected
to the driver: at most one count per length. Packing runs on those counts and produces patterns, such as "5,000
sequences of 700 + 300 + 24". Each slot in a pattern covers a range of ranks among the chunks of its length, and chunks
are assigned to slots by a join on length and rank.

Lengths that pack poorly, as in a corpus of 600-token documents, would need excessive padding. This is detected from
the histogram up front, and chunks of those lengths are split further.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from panelcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    map_text_batches,
    parent_indices,
    concat_ranges,
    rebatch_by_text_bytes,
    sanitize_text,
)
from panelcast.llm.tokens import TokenEncoder, read_tokenizer
from panelcast.sources.workspace import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0
MAX_PADDING_RATIO = 0.02
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 5 << 19
# Rank chunks within shards to avoid skew: the most frequent length is spread over many tasks.
_MIN_SHARDS, _PIECES_PER_SHARD = 64, 100_000
_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first_rank", "end_rank", "first_sequence", "offset"), pa.int64()
    )
)

PackingPattern = tuple[int, ...]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    max_padding: float = MAX_PADDING_RATIO,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Tokenize and chunk the documents, and assign each chunk a sequence and an offset.

    If `digest` is given, such as a checksum function, `ids` holds its result and no tokens are materialized or
    shuffled. Any further splits then require tokenizing the texts a second time.

    See `tokenize_and_chunk`, `plan_chunk_splits` and `assign_chunks_to_sequences`.
    """

    def materialize_chunks(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("ids", digest(col("ids"))) if digest else df)

    chunks = tokenize_and_chunk(docs, tokenizer_path, max_length, end_id)
    materialized = materialize_chunks(chunks)
    if splits := plan_chunk_splits(
        _collect_length_histogram(materialized), max_length, max_padding
    ):
        materialized = materialize_chunks(
            _apply_chunk_splits(chunks if digest else materialized, splits)
        )
    return assign_chunks_to_sequences(materialized, max_length)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the token ids into full-length chunks plus a remainder.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `ids`, encoded as
    little-endian uint32. A null text is treated as empty and yields only `end_id`. No rows are dropped: duplicates
    are packed once per occurrence, and rows without an id are packed with a null `doc_id`.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold at least one token")
    chunk_fn = partial(
        _tokenize_and_chunk_batches,
        encoder=TokenEncoder(read_tokenizer(tokenizer_path)),
        max_length=max_length,
        end_id=end_id,
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return map_text_batches(
        texts,
        chunk_fn,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _tokenize_and_chunk_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        doc_tokens = np.diff(offsets) + 1
        n_chunks = -(-doc_tokens // max_length)
        doc_indices = parent_indices(lengths_to_offsets(n_chunks))
        starts = concat_ranges(0, n_chunks) * max_length
        lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )
    encoder.close()


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> Counter[PackingPattern]:
    """Return the number of sequences to build for each packing pattern.

    Lengths are processed in descending order, each added to the currently shortest packs. If it fits in none, new
    packs are created, each with as many chunks of that length as fit. All packs with the same pattern are extended at
    once, so the cost depends on `max_length` rather than on the number of chunks.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []

    def push_packs(pattern: PackingPattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(pack_heap, (sum(pattern), pattern, count))

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        if not 1 <= length <= max_length:
            raise ValueError(
                f"A piece of {length} tokens cannot be placed in sequences of {max_length}"
            )
        while n_unassigned and pack_heap and pack_heap[0][0] + length <= max_length:
            _, pattern, count = heapq.heappop(pack_heap)
            n_extended = min(count, n_unassigned)
            push_packs((*pattern, length), n_extended)
            push_packs(pattern, count - n_extended)
            n_unassigned -= n_extended
        n_full_packs, remainder = divmod(n_unassigned, max_length // length)
        push_packs((length,) * (max_length // length), n_full_packs)
        push_packs((length,) * remainder, 1)

    patterns = Counter()
    for _, pattern, count in sorted(pack_heap, reverse=True):
        patterns[pattern] += count
    return patterns


def plan_chunk_splits(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> dict[int, PackingPattern]:
    """Map each chunk length that needs splitting to its part lengths; empty if the lengths already pack well.

    The sequence count may exceed the theoretical minimum by a fraction of `max_padding`. Until it is within that
    limit, the leading lengths of the packs with the most padding are shortened just enough to fit one more per sequence.
    """
    if max_padding < 0:
        raise ValueError("The padding allowed cannot be negative")
    min_sequences = -(
        -sum(length * count for length, count in histogram.items()) // max_length
    )
    max_sequences = min_sequences + int(min_sequences * max_padding)
    splits = {length: (length,) for length in histogram}
    while True:
        split_histogram = Counter()
        for length, parts in splits.items():
            for part in parts:
                split_histogram[part] += histogram[length]
        patterns = shortest_pack_first(split_histogram, max_length)
        if patterns.total() <= max_sequences:
            return {length: parts for length, parts in splits.items() if len(parts) > 1}
        lengths_to_split = _high_padding_lengths(
            patterns, max_length, (patterns.total() - max_sequences) * max_length
        )
        head_lengths = {
            length: max_length // (max_length // length + 1)
            for length in lengths_to_split
        }
        new_splits = {
            length: (head, length - head) for length, head in head_lengths.items()
        }
        for length, parts in splits.items():
            splits[length] = tuple(
                subpart for part in parts for subpart in new_splits.get(part, (part,))
            )


def _high_padding_lengths(
    patterns: Counter[PackingPattern], max_length: int, excess_padding: int
) -> Iterator[int]:
    """Yield the lengths whose packs have the most padding, until they account for `excess_padding` tokens."""
    padding_by_length = Counter()
    for pattern, count in patterns.items():
        padding_by_length[pattern[0]] += (max_length - sum(pattern)) * count
    for length, padding in padding_by_length.most_common():
        if excess_padding > 0 and length > 1:
            excess_padding -= padding
            yield length


def _apply_chunk_splits(
    chunks: DataFrame, splits: Mapping[int, PackingPattern]
) -> DataFrame:
    """Replace each chunk whose length is in `splits` with one row per part."""
    parts = [
        {"length": length, "skipped": part_offset, "taken": part_length}
        for length, part_lengths in splits.items()
        for part_offset, part_length in zip(
            lengths_to_offsets(part_lengths).tolist(), part_lengths
        )
    ]
    # The broadcast size is bounded: at most `max_length` parts for each of `max_length` lengths.
    parts = broadcast(chunks.sparkSession.createDataFrame(pa.Table.from_pylist(parts)))
    part_offset = coalesce("skipped", lit(0))
    part_length = coalesce("taken", "length")
    token_ids = substring(
        "ids",
        (part_offset * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (part_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    columns = {
        "start": col("start") + part_offset,
        "length": part_length,
        "ids": token_ids,
    }
    return (
        chunks.join(parts, "length", "left")
        .withColumns(columns)
        .select(*chunks.columns)
    )


def _collect_length_histogram(chunks: DataFrame) -> dict[int, int]:
    return dict(chunks.groupBy("length").count().collect())


def assign_chunks_to_sequences(
    chunks: DataFrame, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each chunk's `sequence_id` (consecutive from 0) and its `offset` in that sequence.

    Requires `doc_id`, `start` and `length`; other columns are passed through. Chunks of equal length are ranked by a
    hash of id and start, so the result does not depend on input order or partitioning. The input is read three times,
    so materialize it first if it is expensive to compute.
    """
    chunks = chunks.drop("sequence_id", "offset").select(
        "length", struct("*").alias("piece")
    )
    histogram = _collect_length_histogram(chunks)
    n_shards = max(_MIN_SHARDS, sum(histogram.values()) // _PIECES_PER_SHARD)
    chunks = chunks.withColumn(
        "shard", pmod(xxhash64("piece.doc_id", "piece.start"), lit(n_shards))
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_sizes = chunks.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (cumulative_count - col("count")).alias("earlier")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("piece.doc_id", "piece.start")
    )
    ranked_chunks = chunks.withColumn("rank", rank_in_shard - 1).join(
        shard_offsets, ["length", "shard"]
    )
    rank = col("rank") + col("earlier")

    # The broadcast size is bounded: each length adds at most two patterns of at most `max_length` slots.
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, max_length))
    )
    assigned_chunks = ranked_chunks.join(broadcast(slots), "length").filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    sequence_id = col("first_sequence") + rank - col("first_rank")
    return assigned_chunks.select("piece.*", sequence_id.alias("sequence_id"), "offset")


def _build_slot_table(patterns: Counter[PackingPattern]) -> pa.Table:
    """Return one row per slot of each pattern, with the range of chunk ranks assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, count in patterns.items():
        for length, offset in zip(pattern, lengths_to_offsets(pattern).tolist()):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count
        first_sequence += count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOTS_SCHEMA)).T), _SLOTS_SCHEMA
    )


def assemble_sequences(
    assigned_chunks: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    pad_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Concatenate assigned chunks into rows of `sequence_id`, `n_tokens`, `pieces` (provenance) and padded `ids`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        rpad(
            token_ids,
            max_length * TOKEN_ID_DTYPE.itemsize,
            lit(TOKEN_ID_DTYPE.type(pad_id).tobytes()),
        ).alias("ids"),
    )
