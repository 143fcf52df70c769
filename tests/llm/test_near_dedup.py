"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from panelcast.llm import near_dedup
from panelcast.llm.components import connected_components
from panelcast.llm.joins import with_group_aggregates
from panelcast.llm.minhash import (
    ROWS_PER_BAND,
    CirculantMinHash,
    required_band_count,
    shingle_sets,
)
from panelcast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from panelcast.llm.queries import near_duplicates
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_duplicate_groups,
    create_df,
    generate_words,
    get_shingles,
    generate_text,
)
from tests.support import collect_rows, read_table_rows


def assert_groups(groups_df, texts: dict, threshold_percent: int) -> None:
    expected = [
        (doc_id, len(get_shingles(texts[doc_id])), group_id, doc_id == group_id)
        for doc_id, group_id in find_duplicate_groups(texts, threshold_percent).items()
    ]
    assert sorted(groups_df.collect()) == sorted(expected)


def make_borderline_texts() -> list[str | None]:
    """Return near-threshold texts: repeatedly edited copies, sliding windows and boilerplate with variable-length suffixes."""
    rng = random.Random(0)
    variants = [generate_words(120, seed=1)]
    for i in range(150):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = f"edit{i}"
        variants.append(words)
    sliding_windows = [
        generate_words(500, seed=2)[start : start + 100] for start in range(0, 400, 7)
    ]
    boilerplate = [
        generate_words(80, seed=3) + generate_words(size // 2, seed=100 + size)
        for size in range(80)
    ]
    texts = [" ".join(words) for words in variants[1:] + sliding_windows + boilerplate]
    texts += EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "É",
        "é",
        "a b c",
        "a b c d",
        "a a a a a",
        "a " * 9,
    ]
    rng.shuffle(texts)
    return texts


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_groups(near_duplicates(spark, sample_dir), texts, 85)


def test_no_false_positives_or_negatives_near_threshold(spark):
    texts = make_borderline_texts()
    assert_groups(
        find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(85)),
        dict(enumerate(texts)),
        85,
    )


def test_groups_are_exact_regardless_of_leader_choice(spark, monkeypatch):
    def pair_with_single_leader(representatives):
        members = representatives.select(near_dedup._shingle_set_key().alias("member"))
        return (
            members.agg(F.max("member").alias("leader"))
            .join(members)
            .filter("member != leader")
        )

    monkeypatch.setattr(near_dedup, "_leader_pairs", pair_with_single_leader)
    texts = make_borderline_texts()[:150]
    assert_groups(
        find_near_duplicate_groups(documents(spark, texts)), dict(enumerate(texts)), 80
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = generate_text(200, seed=4)
    long_text = generate_text(150_000, seed=5)
    rows = [
        (n, f"{base_text} tail{n}" if n % 2 else base_text) for n in range(10, 1500)
    ]
    rows += [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "twice"),
        (3, "twice"),
        (4, None),
        (5, None),
        (None, base_text),
    ]
    rows += [(6, "either"), (6, "or"), (7, "OR")]
    docs = create_df(spark, rows).select(
        lit("mine").alias("kept"), "text", "doc_id", lit(0).alias("row")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (1, long_text),
        (10, base_text),
        (3, "twice"),
        (4, None),
        (5, None),
        (6, "either"),
        (None, base_text),
    ]
    assert (
        sorted(
            ((row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)),
            key=repr,
        )
        == expected
    )


def test_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    words = generate_words(3000, seed=6)
    texts = [" ".join(words[:2500]), " ".join(words[500:])]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    minhash = CirculantMinHash(bands=200)
    first, second = minhash.signatures(hashes, offsets)
    permuted_indices = minhash.sigma[hashes[: offsets[1]] >> 44]
    assert first[:20].tolist() == [
        np.roll(minhash.pi, -shift)[permuted_indices].min() for shift in range(20)
    ]
    assert np.mean(first == second) == pytest.approx(2 / 3, abs=0.05)
    assert (1 - 0.8**ROWS_PER_BAND) ** required_band_count(
        0.8
    ) <= 1e-6 and required_band_count(1) == 1


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(nodes, nodes[1:]),
        *((5000, n) for n in range(1000, 3000)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(create_df(spark, edges * 2, "a long, b long")).collect()
    )
    expected = corpus.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_skewed_key_is_spread_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(8000).withColumn("key", lit(1))
    joined_df = with_group_aggregates(skewed_df, "key", "id", {"size": count("*")})
    partition_counts = joined_df.groupBy(spark_partition_id(), "size").count().collect()
    assert {row.size for row in partition_counts} == {8000} and max(
        row["count"] for row in partition_counts
    ) < 2500
