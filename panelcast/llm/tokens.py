"""Tokenize texts with a `tokenizers` file, encoding each distinct word only once per task."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_WORDS_PER_CALL = 256
# Size limit for cached words and their ids. Once it is reached, uncached words are encoded once per batch.
_REMEMBERED_BYTES = 12 << 20
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in `TOKENIZER_DIR`.

    The definition is serialized with the job, so only the driver needs the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class TokenEncoder:
    """Encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    The definition is analyzed once, at construction. Each task loads the tokenizer lazily and holds it
    until `close` is called.
    """

    def __init__(self, definition: str):
        self.close()
        self._definition = definition
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        tokenizer = Tokenizer.from_str(definition)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # A space always starts a new pre-token, unless the next byte could begin whitespace or an added token.
        added_lead_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._takes_blank = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = flatten_bytes(texts)
        word_offsets, starts_with_space = self._word_edges(data, text_offsets)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        joinable = np.zeros(len(words.dictionary), bool)
        joinable[words.indices.to_numpy()] = starts_with_space
        ids = self._recalled(words.dictionary, joinable).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def close(self) -> None:
        """Release the tokenizer and clear the word cache."""
        self._tokenizer = None
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _recalled(self, words: pa.Array, joinable: np.ndarray) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses."""
        indices = np.full(len(words) + 1, -1)
        indices[pc.index_in(self._known, words).fill_null(len(words)).to_numpy()] = (
            np.arange(len(self._known))
        )
        indices = indices[:-1]
        is_new = indices < 0
        indices[is_new] = len(self._known) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words, joinable[is_new])]
        )
        if self._known.nbytes + self._known_ids.nbytes < _REMEMBERED_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_words]),
                ids,
            )
        return ids.take(indices)

    def _word_edges(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the split offsets that preserve tokenization, and a mask of the splits that precede a space."""
        is_word_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == 0x20)
        is_word_start[space_indices] = self._takes_blank[data[1:][space_indices]]
        is_word_start[text_offsets - 1] = False
        is_boundary = is_word_start.copy()
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return word_offsets, is_word_start[word_offsets[:-1]]

    def _encode_words(self, words: pa.Array, joinable: np.ndarray) -> pa.Array:
        """Return the token ids of each word.

        Words with a leading space are concatenated to reduce tokenizer calls. The resulting ids are split back
        into words using the byte length of each token.
        """
        joinable_words = words.filter(joinable)
        group_offsets = np.append(
            np.arange(0, len(joinable_words), _WORDS_PER_CALL), len(joinable_words)
        )
        ids, _ = self._encode_each(
            pc.binary_join(to_list_array(joinable_words, group_offsets), "")
        )
        joined_ids = to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                flatten_bytes(joinable_words)[1],
            ),
        )
        standalone_ids = to_list_array(*self._encode_each(words.filter(~joinable)))
        indices = (
            np.where(
                joinable, joinable.cumsum(), len(joined_ids) + (~joinable).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([joined_ids, standalone_ids]).take(indices)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _ids(self, text: str) -> list[int]:
        if self._tokenizer is None:
            # Each task has one core, so the library's thread pool only adds overhead.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            if self._by_word:
                # Disable the library's word cache: words are already deduplicated, and it is never freed.
                self._tokenizer.model._resize_cache(0)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for a plain byte-level BPE, whose tokens reproduce the text exactly and never cross word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_plain = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in definition.get("added_tokens", ())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and added_tokens_are_plain
    )
