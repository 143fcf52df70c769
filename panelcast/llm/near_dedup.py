"""Near-duplicate detection: circulant MinHash, LSH banding, exact Jaccard verification and connected components.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose signatures match in a band share a bucket. Each member is compared with only one leader per
   bucket, the most central document, so the cost is linear in the bucket size.
3. Members that step 2 leaves unconnected may still be similar to one another. These pairs are found exactly, with no
   candidate limit, by a prefix filter over the shingles in which they differ from their leader.

Let A ^ B be the symmetric difference. Two sets have a similarity of at least t if and only if (1 + t) |A ^ B| is at
most (1 - t) (|A| + |B|). With D(A) = A ^ L for a leader L, A ^ B equals D(A) ^ D(B). Define the excess of A as
(1 + t) |D(A)| - (1 - t) |A|: then A and B are linked if and only if their excesses sum to at most
2 (1 + t) |D(A) & D(B)|. No set has a lower excess than L itself, so two linked sets with disjoint differences are both
already linked to L. Step 3 can therefore join on shared differences, and content common to a whole group, such as
boilerplate, produces no candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    concat,
    count,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from panelcast.llm.batches import to_list_array, map_text_batches, rebatch_by_text_bytes
from panelcast.llm.components import connected_components, map_ids_to_components
from panelcast.llm.joins import broadcast_if_small, with_group_aggregates
from panelcast.llm.minhash import (
    CirculantMinHash,
    band_keys,
    required_band_count,
    shingle_sets,
)
from panelcast.sources.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Minimum Jaccard similarity (`percent`) and shingle size (`shingle_words`) for linking two documents."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 50 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "Near duplicates need a similarity of 50 to 100 percent and shingles of a word or more"
            )

    def excess(self, n_differences: Column, size: Column) -> Column:
        """Return a set's excess, as defined in the module docstring, scaled by 100."""
        return (100 + self.percent) * n_differences.cast("long") - (
            100 - self.percent
        ) * size

    def links(
        self, excess: Column, other_excess: Column, n_shared_differences: Column
    ) -> Column:
        """Return whether two sets compared with the same leader meet the similarity threshold with each other."""
        return excess + other_excess <= 2 * (
            100 + self.percent
        ) * n_shared_differences.cast("long")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    Every link is verified on the full shingle sets. A pair exactly at the threshold is missed with a probability below
    1e-6, and more similar pairs far less often. Texts that are null or have no words are never linked. Neither are
    rows with a null id, which are kept with a null component. Rows that share an id are treated as one document with
    the union of their links.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketch_fn = partial(_sketch_batches, similarity=similarity, seed=seed)
    sketches = materialize(
        map_text_batches(
            docs,
            sketch_fn,
            "doc_id long, size long, fingerprint binary, buckets array<long>",
        )
    )

    valid_sketches = sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
    duplicate_groups = with_group_aggregates(
        valid_sketches.select("doc_id", "fingerprint"),
        "fingerprint",
        "doc_id",
        {"original": F.min("doc_id"), "last": F.max("doc_id")},
        having=col("original") < col("last"),
    )
    exact_duplicates = materialize(
        duplicate_groups.filter(col("doc_id") != col("original"))
    )
    representatives = valid_sketches.join(
        exact_duplicates, ["doc_id", "fingerprint"], "left_anti"
    )

    compared_pairs = materialize(
        _verify_candidate_pairs(
            materialize(_leader_pairs(representatives)), docs, similarity
        )
    )
    leader_edges = compared_pairs.filter("linked").select(
        "member.doc_id", "leader.doc_id"
    )
    initial_components = connected_components(
        exact_duplicates.select("doc_id", "original").union(leader_edges)
    )
    merged_components = connected_components(
        _find_cross_component_links(compared_pairs, initial_components, similarity)
    )

    groups = sketches.select(
        "doc_id", col("size").alias("n_shingles"), col("doc_id").alias("component_id")
    )
    groups = map_ids_to_components(
        map_ids_to_components(groups, initial_components, "component_id"),
        merged_components,
        "component_id",
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), seed: int = 0
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, similarity, seed).filter(
        col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    unaffected_docs = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicate_rows = docs.select("doc_id", "text", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    first_rows = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", struct("text", to_json("row"))).alias("row")
    )
    return unaffected_docs.union(first_rows.select("row.*"))


def _fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, seed: int
) -> Iterator[pa.RecordBatch]:
    n_bands = required_band_count(similarity.percent / 100)
    minhash = None
    for batch in rebatch_by_text_bytes(batches):
        minhash = minhash or CirculantMinHash(n_bands, seed)
        hashes, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        bucket_keys = band_keys(minhash.signatures(hashes, offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "fingerprint": _fingerprints(hashes, offsets),
                "buckets": to_list_array(
                    bucket_keys.ravel(), np.arange(len(batch) + 1) * n_bands
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        hashes, offsets = shingle_sets(batch["text"], shingle_words)
        shingles = to_list_array(hashes.view(np.int64), offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": _fingerprints(hashes, offsets),
                "set": shingles,
            }
        )


def _shingle_set_key() -> Column:
    """Return the composite key of a shingle set. `doc_id` alone is ambiguous when rows share an id."""
    return struct("doc_id", xxhash64("fingerprint").alias("version"))


def _leader_pairs(representatives: DataFrame) -> DataFrame:
    """Pair each `member` of a bucket with its `leader`: the member with the most collisions across all its buckets."""
    bucket_members = representatives.select(
        _shingle_set_key().alias("member"), explode("buckets").alias("bucket")
    )
    collisions = with_group_aggregates(
        bucket_members,
        "bucket",
        "member",
        {"others": count("*") - 1},
        having=col("others") > 0,
    )
    centrality = F.sum("others").over(Window.partitionBy("member"))
    with_centrality = materialize(
        collisions.distinct().select("bucket", "member", centrality.alias("centrality"))
    )
    with_leader = with_group_aggregates(
        with_centrality,
        "bucket",
        "member",
        {"leader": F.max(struct("centrality", "member")).member},
    )
    return (
        with_leader.filter(col("member") != col("leader"))
        .select("leader", "member")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each pair's symmetric set difference (`differences`), the member's `excess` and a `linked` flag."""
    candidate_ids = pairs.select(
        explode(array("leader.doc_id", "member.doc_id")).alias("doc_id")
    )
    candidate_docs = docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
    shingle_fn = partial(_shingle_batches, shingle_words=similarity.shingle_words)
    doc_shingles = map_text_batches(
        candidate_docs, shingle_fn, "doc_id long, fingerprint binary, set array<long>"
    )
    doc_shingles = materialize(doc_shingles.select(_shingle_set_key(), "set"))
    joined_pairs = pairs.join(doc_shingles.toDF("member", "own"), "member").join(
        doc_shingles.toDF("leader", "led"), "leader"
    )
    pair_differences = joined_pairs.select(
        "leader",
        "member",
        concat(array_except("own", "led"), array_except("led", "own")).alias(
            "differences"
        ),
        F.size("own").cast("long").alias("size"),
        similarity.excess(lit(0), F.size("led").cast("long")).alias("leader_excess"),
    )
    excess = similarity.excess(F.size("differences"), col("size"))
    is_linked = similarity.links(excess, col("leader_excess"), lit(0))
    return pair_differences.select(
        "leader",
        "member",
        "differences",
        excess.alias("excess"),
        is_linked.alias("linked"),
    )


def _find_cross_component_links(
    compared_pairs: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs of components that are linked through two members with the same leader."""
    members = map_ids_to_components(
        compared_pairs.withColumn("component", col("member.doc_id")),
        components,
        "component",
    )
    members = members.select(
        xxhash64("leader").alias("circle"),
        "member",
        "component",
        "differences",
        "excess",
    )
    prefixes = materialize(_prefix_filter_tokens(members, similarity))

    def alias_as_other(df: DataFrame, join_key: str) -> DataFrame:
        return df.toDF(
            *(name if name == join_key else f"other_{name}" for name in df.columns)
        )

    # Join distinct `grade` values first, so pairs that cannot reach the threshold are never generated, even inside
    # the join. Members of a shingle's largest component do not probe, so they are never paired with each other either.
    grades = prefixes.select("shingle", "grade").distinct()
    left_grade = col("grade")
    right_grade = col("other_grade")
    could_link = similarity.links(
        left_grade.excess,
        right_grade.excess,
        least(left_grade.remaining, right_grade.remaining),
    )
    grade_pairs = (
        grades.filter(left_grade.probes)
        .join(alias_as_other(grades, "shingle"), "shingle")
        .filter(could_link)
    )
    member_pairs = prefixes.join(grade_pairs, ["shingle", "grade"]).join(
        alias_as_other(prefixes, "shingle"), ["shingle", "other_grade"]
    )
    is_canonical_pair = ~right_grade.probes | (
        col("component") < col("other_component")
    )
    candidates = (
        member_pairs.filter(is_canonical_pair)
        .select("circle", "member", "other_member")
        .distinct()
    )

    joined_pairs = candidates.join(members, ["circle", "member"]).join(
        alias_as_other(members, "circle"), ["circle", "other_member"]
    )
    overlap = F.size(array_intersect("differences", "other_differences"))
    linked_pairs = joined_pairs.filter(
        similarity.links(col("excess"), col("other_excess"), overlap)
    )
    return linked_pairs.select("component", "other_component").distinct()


def _prefix_filter_tokens(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member's prefix: the differences that could be the rarest shared with a match in another component.

    Only differences that occur in multiple components are considered. `remaining` counts the member's differences
    from the current one through the most frequent, which is an upper bound on the overlap.
    """
    tokens = members.select(
        "circle",
        "member",
        "component",
        "excess",
        explode("differences").alias("shingle"),
    )
    tokens = tokens.withColumn("shingle", xxhash64("circle", "shingle"))
    component_stats = tokens.groupBy("shingle", "component").agg(
        count("*").alias("n"), F.min("excess").alias("excess")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.sum("n").alias("frequency"),
        F.min("excess").alias("least_excess"),
        max_by("component", "n").alias("largest"),
    )
    # Materialize so that tie-breaking for the largest component is stable and the join can split skewed shingles.
    shared_tokens = tokens.join(
        materialize(shingle_stats.filter(col("components") > 1)), "shingle"
    )
    remaining = dense_rank().over(
        Window.partitionBy("circle", "member").orderBy(desc("frequency"), "shingle")
    )
    ranked_tokens = shared_tokens.withColumns(
        {"remaining": remaining, "probes": col("component") != col("largest")}
    )
    prefix_tokens = ranked_tokens.filter(
        similarity.links(col("excess"), col("least_excess"), col("remaining"))
    )
    grade = struct("excess", "remaining", "probes").alias("grade")
    return prefix_tokens.select("shingle", "circle", "member", "component", grade)
