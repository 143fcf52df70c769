"""Word shingles and their circulant MinHash signatures (C-MinHash; Li and Li, 2021)."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from panelcast.llm.words import RunningHash, mix64, split_on_whitespace

UNIVERSE_BITS = 20
ROWS_PER_BAND = 5
MAX_FALSE_NEGATIVE_RATE = 1e-6

_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    Texts are ASCII lower-cased and split on ASCII whitespace. A text shorter than `shingle_size` words is one shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    lengths = np.clip(words.counts, 1, shingle_size)
    counts = words.counts - lengths + 1
    offsets = lengths_to_offsets(counts)
    text_indices = parent_indices(offsets)
    hashes = RunningHash(words.hashes()).of(
        concat_ranges(words.bounds[:-1], counts), lengths[text_indices]
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes, text_indices)
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def required_band_count(
    similarity: float, false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE
) -> int:
    """Return the minimum number of LSH bands needed to meet `false_negative_rate` at the given Jaccard similarity."""
    collision_prob = similarity**ROWS_PER_BAND
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    )


class CirculantMinHash:
    """Computes all coordinates of a MinHash signature from two permutations.

    The first, sigma, permutes the universe once. Coordinate k is the minimum of the second, pi, circularly shifted by
    k: `min(pi[(sigma[x] + k) % universe] for x in set)`. An element's values for all coordinates therefore form a
    contiguous slice of pi and can be looked up without any arithmetic.
    """

    def __init__(self, bands: int, seed: int = 0, universe_bits: int = UNIVERSE_BITS):
        self.coordinates = bands * ROWS_PER_BAND
        self._dropped_bits = 64 - universe_bits
        rng = np.random.default_rng(seed)
        universe_size = 1 << universe_bits
        self.sigma, self.pi = (
            rng.permutation(universe_size).astype(np.int32) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.resize(self.pi, universe_size + self.coordinates - 1), self.coordinates
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash signature matrix, with one row per set."""
        positions = self.sigma[hashes >> self._dropped_bits]
        signatures = np.full(
            (len(offsets) - 1, self.coordinates), len(self.pi), np.int32
        )
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                permuted_values = self._shifts[
                    positions[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                ]
                np.minimum(signature, permuted_values.min(axis=0), out=signature)
        return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Return LSH bucket keys by hashing each band of each signature together with its band index."""
    bands = signatures.astype(np.uint64).reshape(len(signatures), -1, ROWS_PER_BAND)
    keys = mix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for row in range(ROWS_PER_BAND):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
