"""Tests that substring deduplication matches a naive sliding-window reference implementation."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelcast.llm.queries import substring_dedup
from panelcast.llm.substring_dedup import (
    _partition_windows_by_hash,
    _find_duplicate_windows,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_deduplicated_words,
    generate_text,
    split_words,
)
from tests.support import collect_rows, read_table_rows


def test_query_digests_match_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    expected = {
        (
            doc_id,
            n := len(split_words(texts[doc_id])),
            n - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, retained_words in get_deduplicated_words(texts, 20).items()
    }
    assert sorted(substring_dedup(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("window, bucket_bytes", [(1, 10**6), (6, 40)])
def test_removes_frequent_duplicates_with_unordered_ids_across_buckets(
    spark, window, bucket_bytes
):
    rng = random.Random(window)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices("aab  \n", k=rng.randint(0, 90))) for _ in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=30)) for _ in range(10)]
    rows = list(
        zip(rng.sample([*range(-60, 60), 2**63 - 1, -(2**63)], len(texts)), texts)
    )
    results = collect_rows(
        remove_duplicate_substrings(create_df(spark, rows), window, bucket_bytes)
    )
    assert {
        row["doc_id"]: split_words(row["text"]) for row in results
    } == get_deduplicated_words(dict(rows), window)
    for row in results:
        endpoints = [
            endpoint for interval in row["removed"] for endpoint in interval.values()
        ]
        assert (
            endpoints == sorted(set(endpoints))
            and sum(endpoints[1::2]) - sum(endpoints[::2]) == row["n_removed"]
        )
        assert row["removed"] or row["text"] == dict(rows)[row["doc_id"]]


def test_handles_long_text_and_passage_shared_by_most_documents(spark):
    shared_passage = generate_text(60, seed=1)
    long_text = " ".join(f"w{i}" for i in range(300_000))
    texts = [
        f"{long_text} {shared_passage}",
        *(f"a{n}\n{shared_passage}\tz{n}" for n in range(2000)),
        "same " * 50_000,
    ]
    deduplicated = {
        row["doc_id"]: row["text"]
        for row in collect_rows(remove_duplicate_substrings(documents(spark, texts)))
    }
    assert deduplicated == dict(
        enumerate([texts[0], *(f"a{n}\nz{n}" for n in range(2000)), "same "])
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x a b"),
        (2, "y"),
        (3, None),
    ]
    docs = create_df(spark, rows).withColumns(
        dict.fromkeys(("removed", "n_words", "bucket"), lit("other"))
    )
    results = (
        remove_duplicate_substrings(docs, window=2)
        .select("doc_id", "n_removed", "text")
        .collect()
    )
    expected = [
        (1, 0, "a b c"),
        (1, 0, "a b c"),
        (None, 0, "a b c"),
        (2, 2, "x "),
        (2, 0, "y"),
        (3, 0, None),
    ]
    assert sorted(map(tuple, results), key=repr) == sorted(expected, key=repr)


def test_subpartitioning_buckets_does_not_change_result(spark):
    passage = generate_text(60, seed=99)
    texts = [
        f"{generate_text(50, seed % 25)} {passage * (seed % 3)} {generate_text(30, seed + 100)}"
        for seed in range(60)
    ]
    docs = create_df(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS])))
    results = sorted(
        remove_duplicate_substrings(docs, bucket_bytes=2000, fan_out=4).collect()
    )
    assert results == sorted(remove_duplicate_substrings(docs).collect())
    expected = get_deduplicated_words(dict(enumerate([*texts, *EDGE_CASE_TEXTS])), 20)
    assert {row.doc_id: split_words(row.text) for row in results} == expected


def test_output_partitioning_is_independent_of_input_row_order():
    doc_batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [generate_text(40, seed=1)]})
        for doc_id in range(9)
    ]
    window_batches = [
        batch
        for docs in doc_batches
        for batch in _partition_windows_by_hash([docs], window=20, buckets=1)
    ]
    forward_result, reversed_result = (
        _find_duplicate_windows(pa.Table.from_batches(batches), buckets=2)
        for batches in (window_batches, window_batches[::-1])
    )
    assert len(forward_result) == 2 and forward_result.drop(
        "places"
    ) == reversed_result.drop("places")
