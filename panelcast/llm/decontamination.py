"""Benchmark decontamination by greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Seeds, the word n-grams that a document shares with a benchmark item, are found by a hash join against an index of
the benchmark. For candidate pairs whose seeds could cover enough of the item, the longest common substrings are
greedily marked as non-overlapping tiles. Tiles may appear in any order, so an item is detected even if its sentences
are reordered or interleaved with other text. A document is contaminated if the tiles cover a given fraction of an item.

The benchmark is split into blocks of bounded size. Each block is broadcast for one scan of the corpus, which is never
shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_by_budget,
    rebatch_by_text_bytes,
    sanitize_text,
)
from panelcast.llm.joins import broadcast_if_small
from panelcast.llm.words import RunningHash, split_normalized_words
from panelcast.sources.workspace import materialize

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5
BLOCK_BYTES = 8 << 20

_JOIN_BATCH_SIZE = 2_000_000
_TILE_TYPE = pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int32()))
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = MIN_COVERAGE,
    min_tile: int = MIN_TILE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for document-item pairs that meet the coverage threshold.

    Coverage is the fraction of an item's words covered by tiles. `benchmark` has an integer `item_id` and a `text`
    column. Case and punctuation are ignored, and tile positions are word offsets. Ties in match length are broken by
    earliest position in the item, then in the document. Texts that are null or shorter than `min_tile` words never
    match. Null ids are preserved, and duplicate documents produce duplicate matches.
    """
    if min_tile < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "Tiles need at least one word, and the coverage must be above 0 and at most 1"
        )
    docs = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1

    def match_block(block_id: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).distinct()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            block_items.toArrow()
        )
        match_func = partial(
            _match_batches, items=broadcast_items, coverage=coverage, min_tile=min_tile
        )
        matches = materialize(
            map_text_batches(docs, match_func, from_arrow_schema(_MATCHES_SCHEMA))
        )
        broadcast_items.unpersist()
        return matches

    return reduce(DataFrame.union, map(match_block, range(n_blocks)))


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """For each row of `docs`, return a `contaminated` flag, `n_items`, and the highest-coverage item with its tiles."""
    best_match = min_by(
        struct("item_id", "coverage", "tiles"), struct(-col("coverage"), "item_id")
    )
    match_summary = matches.groupBy(col("doc_id").alias("matched")).agg(
        count_distinct(struct("item_id")).alias("n_items"), best_match.alias("best")
    )
    report = docs.select("doc_id").join(
        match_summary, col("doc_id").eqNullSafe(col("matched")), "left"
    )
    n_items = coalesce("n_items", lit(0))
    return report.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop matched documents, preserving all columns. Rows with the same id, including null, are dropped together."""
    matched_ids = broadcast_if_small(matches.select(col("doc_id").alias("matched")))
    return docs.join(
        matched_ids, docs["doc_id"].eqNullSafe(matched_ids["matched"]), "left_anti"
    )


class TilingSequence:
    """Tiling state for one text: its running word hashes and the start positions of its unmarked seeds."""

    def __init__(self, hashes: RunningHash, seeds: np.ndarray, min_tile: int):
        self.hashes = hashes
        self.seeds = seeds
        self.min_tile = min_tile

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of windows of `length` words made up entirely of unmarked seeds."""
        shift = length - self.min_tile
        last_seeds = self.seeds[shift:]
        starts = last_seeds[last_seeds - self.seeds[: len(last_seeds)] == shift] - shift
        return starts, self.hashes.of(starts, length)

    def mark(self, start: int, length: int) -> None:
        """Remove the seeds that overlap a new tile."""
        self.seeds = self.seeds[
            (self.seeds + self.min_tile <= start) | (self.seeds >= start + length)
        ]


def greedy_string_tiling(
    item: TilingSequence, doc: TilingSequence
) -> Iterator[tuple[int, int, int]]:
    """Repeatedly mark the longest unmarked match and yield it as (item start, document start, length)."""

    def find_first_match(length: int) -> tuple[int, int] | None:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item.windows(
            length
        ), doc.windows(length)
        _, item_indices, doc_indices = np.intersect1d(
            item_hashes, doc_hashes, return_indices=True
        )
        if not len(item_indices):
            return None
        return int(item_starts[item_indices.min()]), int(
            doc_starts[doc_indices[item_indices.argmin()]]
        )

    length = len(item.seeds) + item.min_tile - 1
    while len(item.seeds) and length >= item.min_tile:
        if match := find_first_match(length):
            item.mark(match[0], length)
            doc.mark(match[1], length)
            yield *match, length
        else:
            length = (
                bisect_left(
                    range(length),
                    True,
                    lo=item.min_tile,
                    key=lambda n: find_first_match(n) is None,
                )
                - 1
            )


class SeedIndex:
    """Inverted index mapping each distinct seed to its positions in a block of benchmark items."""

    def __init__(self, texts: pa.Array, min_tile: int):
        words = split_normalized_words(texts)
        self.min_tile = min_tile
        self.bounds = words.bounds
        self.hashes = RunningHash(words.hashes())
        self.item_of = parent_indices(words.bounds)
        self.sizes = words.counts
        starts, _ = words.windows(min_tile)
        seed_ids, unique_hashes = pd.factorize(self.hashes.of(starts, min_tile))
        self.kinds = pd.Index(unique_hashes)
        self.places = starts[np.argsort(seed_ids, kind="stable")]
        self.place_counts = np.bincount(seed_ids)
        self.place_bounds = lengths_to_offsets(self.place_counts)

    def matches(
        self, texts: pa.Array, coverage: float
    ) -> Iterator[tuple[int, int, float, list[tuple]]]:
        """Yield (text index, item index, coverage, tiles) for each pair that meets the coverage threshold."""
        words = split_normalized_words(texts)
        hashes = RunningHash(words.hashes())
        starts, offsets = words.windows(self.min_tile)
        seed_ids = self.kinds.get_indexer(hashes.of(starts, self.min_tile))
        hits = np.flatnonzero(seed_ids >= 0)
        starts = starts[hits]
        seed_ids = seed_ids[hits]
        offsets = np.searchsorted(hits, offsets)

        for row, item, item_seeds, shared_seed_ids in self._candidates(
            seed_ids, offsets, coverage
        ):
            doc_span = slice(offsets[row], offsets[row + 1])
            doc = TilingSequence(
                hashes,
                starts[doc_span][np.isin(seed_ids[doc_span], shared_seed_ids)],
                self.min_tile,
            )
            tiles = [
                (item_start - self.bounds[item], doc_start - words.bounds[row], length)
                for item_start, doc_start, length in greedy_string_tiling(
                    TilingSequence(self.hashes, item_seeds, self.min_tile), doc
                )
            ]
            item_coverage = sum(length for _, _, length in tiles) / self.sizes[item]
            if item_coverage >= coverage:
                yield row, item, item_coverage, sorted(tiles)

    def _candidates(
        self, seed_ids: np.ndarray, offsets: np.ndarray, coverage: float
    ) -> Iterator[tuple]:
        """Join each text's distinct seeds to the index and yield the pairs whose seed coverage meets the threshold."""
        rows, seed_ids = np.divmod(
            np.unique(parent_indices(offsets) * len(self.kinds) + seed_ids),
            max(len(self.kinds), 1),
        )
        offsets = np.searchsorted(rows, np.arange(len(offsets)))
        counts = self.place_counts[seed_ids]
        for span in split_by_budget(
            np.diff(lengths_to_offsets(counts)[offsets]), _JOIN_BATCH_SIZE
        ):
            chunk = slice(offsets[span.start], offsets[span.stop])
            pos = self.places[
                concat_ranges(self.place_bounds[seed_ids[chunk]], counts[chunk])
            ]
            row = np.repeat(rows[chunk], counts[chunk])
            seed_id = np.repeat(seed_ids[chunk], counts[chunk])
            order = np.lexsort((pos, row))
            row = row[order]
            seed_id = seed_id[order]
            pos = pos[order]
            item = self.item_of[pos]
            is_pair_start = run_start_mask(row, item)
            n_new_words = np.where(
                is_pair_start,
                self.min_tile,
                np.minimum(np.diff(pos, prepend=0), self.min_tile),
            )
            pair_offsets = np.append(np.flatnonzero(is_pair_start), len(pos))
            seed_coverage = (
                np.diff(lengths_to_offsets(n_new_words)[pair_offsets])
                / self.sizes[item[pair_offsets[:-1]]]
            )
            for pair in np.flatnonzero(seed_coverage >= coverage):
                start, end = pair_offsets[pair : pair + 2]
                yield row[start], item[start], pos[start:end], seed_id[start:end]


def _match_batches(
    batches: Iterator[pa.RecordBatch], items: Broadcast, coverage: float, min_tile: int
) -> Iterator[pa.RecordBatch]:
    index = SeedIndex(items.value["text"].combine_chunks(), min_tile)
    item_ids = items.value["item_id"]
    for batch in rebatch_by_text_bytes(batches):
        matches = [
            dict(
                zip(
                    _MATCHES_SCHEMA.names,
                    (
                        batch["doc_id"][row].as_py(),
                        item_ids[item].as_py(),
                        item_coverage,
                        tiles,
                    ),
                )
            )
            for row, item, item_coverage, tiles in index.matches(
                batch["text"], coverage
            )
        ]
        yield pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)
