"""Word tokenization for batches of texts, and Karp-Rabin rolling hashes of word sequences."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class EncodedWords:
    """Texts split into dictionary-encoded words, so each distinct word is processed once per batch.

    `data` holds the bytes of each text followed by a space, with per-text offsets in `text_bounds`. Word i is
    `data[starts[i]:ends[i]]` and equals `vocabulary[codes[i]]`. `bounds` holds the per-text word offsets.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.text_bounds = flatten_bytes(padded)
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        words_and_separators = to_binary_array(
            self.data, np.append(boundaries, len(self.data))
        )
        encoded = words_and_separators.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash for each vocabulary entry, determined only by the word and the seed."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            (xxhash.xxh3_64_intdigest(word, seed) for word in words),
            np.uint64,
            len(words),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return self.vocabulary_hashes(seed)[self.codes]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every window of `length` words within a text, and the per-text window offsets."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace without normalizing them."""
    return EncodedWords(
        texts, lambda data: (data != 0x20) & ~_between(data, 0x09, 0x0D)
    )


def split_normalized_words(texts: pa.Array) -> EncodedWords:
    """Lowercase texts and split them on whitespace and punctuation."""
    return EncodedWords(pc.utf8_lower(texts), _is_word_byte)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    mask = (
        _between(data, ord("a"), ord("z"))
        | _between(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )
    lead_indices = np.flatnonzero(data >= 0xC2)
    prefix = data[lead_indices].astype(np.uint16) << 8 | data[lead_indices + 1]
    # UTF-8 prefixes of Latin-1 symbols, general punctuation (U+2000 to U+207F) and CJK punctuation (U+3000 to U+303F).
    for width, is_separator in (
        (2, prefix >> 8 == 0xC2),
        (3, np.isin(prefix, (0xE280, 0xE281, 0xE380))),
    ):
        mask[lead_indices[is_separator, None] + np.arange(width)] = False
    return mask


def _between(data: np.ndarray, lower: int, upper: int) -> np.ndarray:
    return data - np.uint8(lower) <= upper - lower


class RunningHash:
    """Karp-Rabin rolling hash modulo 2**64. After one pass over the tokens, any window can be hashed in O(1)."""

    def __init__(self, tokens: np.ndarray):
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _powers(_HASH_BASE, len(tokens)), out=self._sums[1:])
        self._unshift = _powers(_HASH_BASE_INVERSE, len(tokens))

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the windows of `length` tokens that begin at `starts`."""
        return (self._sums[starts + length] - self._sums[starts]) * self._unshift[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
