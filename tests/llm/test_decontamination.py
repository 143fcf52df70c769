"""Tests that tiles match reference greedy string tiling and that reordered benchmark text is detected."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelcast.llm.decontamination import (
    SeedIndex,
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from panelcast.llm.queries import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_words, generate_text
from tests.support import collect_rows, read_table_rows


def reference_greedy_tiling(
    item: list[str], doc: list[str], min_tile: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(i: int, j: int) -> int:
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] == doc[j + length]
        ):
            length += 1
        return length

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        ]
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_tile:
            return sorted(tiles)
        item[i : i + length], doc[j : j + length] = ["item mark"] * length, [
            "doc mark"
        ] * length
        tiles.append((i, j, length))


WORD_LISTS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=25), min_size=1, max_size=3
)


@settings(deadline=None, max_examples=150, database=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 4), st.sampled_from([0.1, 0.5, 1.0]))
def test_tiles_match_reference_greedy_tiling(items, docs, min_tile, min_coverage):
    expected = []
    for doc_index, doc in enumerate(docs):
        for item_index, item in enumerate(items):
            tiles = reference_greedy_tiling(item, doc, min_tile)
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item))
                >= min_coverage
            ):
                expected.append((doc_index, item_index, coverage, tiles))
    index = SeedIndex(pa.array(map(" ".join, items)), min_tile)
    assert list(index.matches(pa.array(map(" ".join, docs)), min_coverage)) == expected


def test_detects_contamination_in_reordered_reformatted_and_long_texts(spark):
    item = generate_words(40, seed=1)
    other_item = generate_words(30, seed=2)
    sentences = [" ".join(item[start : start + 5]) for start in range(0, 40, 5)]
    random.Random(0).shuffle(sentences)
    rows = [
        (1, " and so ".join(sentences)),
        (2, "“" + "” — ".join(item).upper() + "»"),
        (
            3,
            f"{generate_text(200_000, seed=3, syllables='do gu pa')} {' '.join(other_item[:20])} {' '.join(item)}",
        ),
        (4, " ".join(item[:12] * 5)),
        (None, " ".join(other_item)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = create_df(spark, [*rows, rows[0]]).withColumn("matched", lit(4))
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (None, " ".join(other_item)),
        (8, None),
        (9, "one"),
    ]
    matches = find_benchmark_matches(
        docs, create_df(spark, items, "item_id long, text string"), block_bytes=400
    )

    report = collect_rows(build_contamination_report(docs, matches))
    contaminated = {
        row["doc_id"]: (row["n_items"], row["item_id"], row["coverage"])
        for row in report
        if row["contaminated"]
    }
    assert len(report) == len(rows) + 1
    assert contaminated == {
        1: (1, 7, 1.0),
        2: (1, 7, 1.0),
        3: (2, 7, 1.0),
        None: (1, None, 1.0),
    }
    clean_df = drop_contaminated(docs, matches)
    assert clean_df.columns == docs.columns and sorted(
        row["doc_id"] for row in collect_rows(clean_df)
    ) == [4, *range(10, 17)]


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    flagged = [
        row
        for row in collect_rows(benchmark_contamination(spark, sample_dir))
        if row["contaminated"]
    ]
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert exact_match_ids and exact_match_ids <= {row["doc_id"] for row in flagged}
    for row in flagged:
        tiles = reference_greedy_tiling(
            items[row["item_id"]].split(), texts[row["doc_id"]].split(), 4
        )
        assert [tuple(tile.values()) for tile in row["tiles"]] == tiles
