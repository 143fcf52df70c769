"""Small synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "é ü ß 漢字 🙂",
    "\x00 \x0b nul\x0c",
    "x" * 5000,
]


def generate_words(
    n_words: int, seed: int, syllables: str = "ba ke lo mi nu ra se ti vo"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, **kwargs) -> str:
    return " ".join(generate_words(n_words, seed, **kwargs))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_deduplicated_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(members) for node, members in components.items()}


def find_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: set(map(hash, get_shingles(text))) for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        overlap = len(left & right) if 100 * min_size >= threshold_pct * max_size else 0
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            min_size + max_size - overlap
        )

    return find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
