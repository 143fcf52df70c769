"""Tests that sequence packing preserves token IDs exactly and keeps padding low."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32, lit
from tokenizers import Tokenizer

from panelcast.llm import tokens
from panelcast.llm.packing import (
    assemble_sequences,
    plan_chunk_splits,
    pack_documents,
    assign_chunks_to_sequences,
    shortest_pack_first,
)
from panelcast.llm.queries import packed_pieces
from panelcast.llm.tokens import TokenEncoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text
from tests.support import group_rows, collect_rows, read_table_rows

TOKENIZER = Tokenizer.from_str(read_tokenizer())
ENCODER = TokenEncoder(read_tokenizer())
FRAGMENTS = [
    *" \n\t\x1c\x85  　a1é漢🙂.'<",
    " ",
    " the",
    "'s",
    "'ll",
    "\r\n",
    "<|endoftext|>",
]


def encode_with_eos(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6)
)
def test_encoding_by_distinct_words_matches_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_with_eos(text)[:-1] for text in texts
    ]


def test_encoding_is_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    encoder = TokenEncoder(read_tokenizer())
    for text in (generate_text(200, seed) for seed in range(4)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == encode_with_eos(text)[:-1]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    text = "Two  Words, twice"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert TokenEncoder(tokenizer_json).encode(pa.array([text]))[0].tolist() == expected


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packs_each_chunk_once_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern, count in patterns.items():
        assert sum(pattern) <= 32
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_assigns_chunks_to_shortest_packs_first():
    assert shortest_pack_first({7: 2, 6: 1, 3: 2, 2: 7}, 10) == {
        (6, 3): 1,
        (7, 3): 1,
        (7, 2): 1,
        (2,) * 5: 1,
        (2,): 1,
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 10**12)),
    st.sampled_from([0, 0.02, 0.3]),
)
def test_chunk_splits_preserve_tokens_and_respect_max_padding(histogram, max_padding):
    splits = plan_chunk_splits(histogram, 30, max_padding)
    counts = Counter()
    assert all(
        sum(parts) == length and min(parts) > 0 for length, parts in splits.items()
    )
    for length, count in histogram.items():
        for part in splits.get(length, [length]):
            counts[part] += count
    min_sequences = -(-sum(length * count for length, count in histogram.items()) // 30)
    assert (
        shortest_pack_first(counts, 30).total() - min_sequences
        <= min_sequences * max_padding
    )


def test_splits_only_lengths_that_pack_poorly():
    assert plan_chunk_splits({600: 1000, 424: 1000, 1024: 50}, 1024, 0.02) == {}
    assert plan_chunk_splits({600: 1000, 1000: 10, 1024: 50}, 1024, 0.02) == {
        600: (512, 88)
    }


def test_identical_medium_length_documents_pack_efficiently(spark):
    text = generate_text(16, seed=3)
    ids = np.array(encode_with_eos(text), "<u4")
    docs = create_df(spark, [(doc_id, text) for doc_id in range(200)])
    max_length = len(ids) * 7 // 4
    chunks = collect_rows(pack_documents(docs, max_length=max_length))
    chunks_by_doc = group_rows(chunks, "doc_id", "start")
    assert [
        b"".join(chunk["ids"] for chunk in doc_chunks)
        for doc_chunks in chunks_by_doc.values()
    ] == [ids.tobytes()] * 200
    assert all(
        chunk["ids"] == ids[chunk["start"] :][: chunk["length"]].tobytes()
        for chunk in chunks
    )
    assert 200 * len(ids) > 0.97 * max_length * len(
        {chunk["sequence_id"] for chunk in chunks}
    )

    digests = collect_rows(pack_documents(docs, max_length=max_length, digest=crc32))
    expected = [chunk | {"ids": zlib.crc32(chunk["ids"])} for chunk in chunks]
    assert group_rows(digests, "doc_id", "start") == group_rows(
        expected, "doc_id", "start"
    )


def test_query_packs_each_token_once_with_low_padding(spark, sample_dir):
    chunks = collect_rows(packed_pieces(spark, sample_dir))
    chunks_by_doc = group_rows(chunks, "doc_id", "start")
    for row in read_table_rows(sample_dir, "documents"):
        ids, group = (
            np.array(encode_with_eos(row["text"]), "<u4"),
            chunks_by_doc[row["doc_id"]],
        )
        offsets = list(accumulate((chunk["length"] for chunk in group), initial=0))
        expected = [
            (start, zlib.crc32(ids[start:end]), offsets[-1])
            for start, end in pairwise(offsets)
        ]
        assert [
            (chunk["start"], chunk["ids_crc32"], chunk["doc_tokens"]) for chunk in group
        ] == expected
        assert offsets[-1] == len(ids)
    sequences = group_rows(chunks, "sequence_id", "offset")
    for group in sequences.values():
        offsets = list(accumulate((chunk["length"] for chunk in group), initial=0))
        assert [chunk["offset"] for chunk in group] == offsets[:-1] and offsets[
            -1
        ] <= 1024
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(chunk["length"] for chunk in chunks) > 0.99 * 1024 * len(sequences)


def test_packing_round_trips_documents_including_edge_cases(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(40_000, seed=1)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    packed_df = pack_documents(
        create_df(spark, rows).withColumn("length", lit("other")), max_length=64
    )
    tokens_by_doc = defaultdict(list)
    for sequence in collect_rows(assemble_sequences(packed_df, 64, pad_id=50256)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [50256] * (64 - sequence["n_tokens"])
        for chunk in sequence["pieces"]:
            tokens_by_doc[chunk["doc_id"]] += enumerate(
                ids[chunk["offset"] :][: chunk["length"]], chunk["start"]
            )
    for doc_id, text in rows:
        assert sorted(tokens_by_doc[doc_id]) == sorted(
            list(enumerate(encode_with_eos(text))) * rows.count((doc_id, text))
        )


def test_assignments_are_independent_of_partitioning_with_skewed_lengths(spark):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 = 0, id % 16 + 1, 5) AS length"
    )
    chunks = chunks.withColumns(
        dict.fromkeys(("rank", "shard", "offset"), lit("other"))
    )
    assignments = sorted(assign_chunks_to_sequences(chunks, 16).collect())
    assert assignments == sorted(
        assign_chunks_to_sequences(chunks.repartition(5), 16).collect()
    )
    assert (
        len({(row.sequence_id, row.offset) for row in assignments})
        == len(assignments)
        == 3000
    )
