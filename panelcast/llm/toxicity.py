"""Toxicity scoring with a bidirectional GRU over word and character features.

Each word's embedding is concatenated with the mean embedding of its character trigrams, which also covers
out-of-vocabulary words. The network scores overlapping windows across the whole text, and the document score pools the
top three, so benign text cannot dilute toxic passages. The pooling weights are learned jointly with the network, so the
labels determine how much an isolated toxic word contributes.

A document-level label is a weak signal for any one of its hundreds of words. One dimension of each word embedding is
therefore initialized from the count-based evidence in the training sample that the word indicates toxicity.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    split_texts_by_bytes,
)
from panelcast.llm.recurrent import AttentionBiGru
from panelcast.llm.training import (
    Adam,
    ConstantScorer,
    SampleLimits,
    TextScorer,
    balanced_batches,
    sigmoid,
    train_scorer,
)
from panelcast.llm.words import split_normalized_words

TOXICITY_THRESHOLD = 0.7
WINDOW, STRIDE = 48, 36
TOP_K_WINDOWS = 3
MAX_VOCABULARY = 100_000

_WORD_WIDTH, _TRIGRAM_WIDTH, _HIDDEN = 8, 4, 8
_TRIGRAM_BITS = 14
_WINDOW_BATCH_SIZE = 512
# Assumed toxic fraction of the documents containing a marker word, and the prior that a word is a marker (1 in N).
_MARKER_PURITY, _WORDS_PER_MARKER = 0.95, 10_000
_MARKER_SCALE, _EMBEDDING_RATE = 4.0, 0.05


class TokenizedTexts:
    """Dictionary-encoded texts: `codes` into distinct lowercase `words`, per-text offsets in `bounds`, and trigrams."""

    def __init__(self, texts: pa.Array):
        chunks, counts = [], []
        for span in list(split_texts_by_bytes(texts)) or [slice(0)]:
            words = split_normalized_words(texts[span])
            chunks.append(pa.DictionaryArray.from_arrays(words.codes, words.vocabulary))
            counts.append(words.counts)
        encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
        self.codes = encoded.indices.to_numpy()
        self.words = encoded.dictionary
        self.counts = np.concatenate(counts)
        self.bounds = lengths_to_offsets(self.counts)

        word_bytes, offsets = flatten_bytes(
            pc.binary_join_element_wise(b"", self.words, b"", b" ")
        )
        word_bytes = word_bytes.astype(np.uint32)
        trigrams = word_bytes[:-2] << 16 | word_bytes[1:-1] << 8 | word_bytes[2:]
        self._trigrams = trigrams * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_BITS)
        self._trigram_bounds = offsets

    def trigrams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed byte trigrams of the given words, including word boundaries, and the count per word."""
        starts = self._trigram_bounds[codes]
        counts = self._trigram_bounds[codes + 1] - starts - 2
        return self._trigrams[concat_ranges(starts, counts)], counts

    def windows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts, which must be non-empty, into sliding windows, aligning the last one with the end of the text.

        Returns the codes with shape (time, window), a mask of non-padding positions, and per-text window offsets.
        """
        excess_words = np.maximum(self.counts[rows] - WINDOW, 0)
        n_windows = -(-excess_words // STRIDE) + 1
        offsets = lengths_to_offsets(n_windows)
        text_indices = parent_indices(offsets)
        starts = self.bounds[rows][text_indices] + np.minimum(
            concat_ranges(0, n_windows) * STRIDE, excess_words[text_indices]
        )
        mask = np.arange(WINDOW)[:, None] < self.counts[rows][text_indices]
        return self.codes[starts + np.arange(WINDOW)[:, None] * mask], mask, offsets


@dataclass
class ToxicityModel:
    """Toxicity classifier holding the vocabulary, embedding tables, network and top-k pooling log-weights.

    Row 0 of `word_vectors` is reserved for out-of-vocabulary words.
    """

    vocabulary: pa.Array
    word_vectors: np.ndarray
    trigram_vectors: np.ndarray
    network: AttentionBiGru
    ranks: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score all windows of each text and return its toxicity probability, or 0 if it has no words."""
        tokens = TokenizedTexts(texts)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(tokens.counts)
        if len(rows):
            vectors = self.embed(
                self.word_rows(tokens), *tokens.trigrams(np.arange(len(tokens.words)))
            )
            codes, mask, offsets = tokens.windows(rows)
            logits = self.window_logits(vectors, codes, mask)
            scores[rows] = sigmoid(
                logits[_top_k_windows(logits, offsets)].astype(float)
                @ self.rank_weights()
            )
        return scores

    def rank_weights(self) -> np.ndarray:
        """Return the softmax weights for pooling the top-k window logits, highest-scoring window first."""
        return np.exp(self.ranks) / np.exp(self.ranks).sum()

    def word_rows(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each distinct word's row in `word_vectors`."""
        return pc.index_in(tokens.words, self.vocabulary).fill_null(-1).to_numpy() + 1

    def embed(
        self, word_rows: np.ndarray, trigrams: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with its mean trigram embedding."""
        trigram_sums = np.add.reduceat(
            self.trigram_vectors.take(trigrams, axis=0), lengths_to_offsets(counts)[:-1]
        )
        return np.hstack(
            [
                self.word_vectors[word_rows],
                trigram_sums / counts[:, None].astype(np.float32),
            ]
        )

    def window_logits(
        self, vectors: np.ndarray, codes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute the logit of each window, running the network in batches of bounded size."""
        batches = [
            slice(start, start + _WINDOW_BATCH_SIZE)
            for start in range(0, codes.shape[1], _WINDOW_BATCH_SIZE)
        ]
        inputs = (
            (
                _build_network_inputs(vectors, codes[:, batch], mask[:, batch]),
                mask[:, batch],
            )
            for batch in batches
        )
        return np.concatenate(
            [self.network.logits(*batch_inputs) for batch_inputs in inputs]
        )


def _build_network_inputs(
    vectors: np.ndarray, codes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = vectors.take(codes, axis=0)
    inputs[~mask] = 0
    return inputs.mT


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, steps: int = 200, seed: int = 0
) -> TextScorer:
    """Train on in-memory texts, skipping those without words. Return a constant scorer if a class is then missing."""
    tokens = TokenizedTexts(texts)
    nonempty_rows = np.flatnonzero(tokens.counts)
    if len(np.unique(labels[nonempty_rows])) < 2:
        return ConstantScorer(int(labels[nonempty_rows].sum()), len(nonempty_rows))
    rng = np.random.default_rng(seed)
    model = _init_model(tokens, labels, rng)
    optimizer = Adam(
        model.network.weights | {"ranks": model.ranks},
        rate=0.02,
        steps=steps,
        decay=0.05,
    )
    word_rows = model.word_rows(tokens)
    for batch in balanced_batches(labels[nonempty_rows], 32, steps, rng):
        _train_step(
            model,
            optimizer,
            tokens,
            word_rows,
            nonempty_rows[batch],
            labels[nonempty_rows[batch]].astype(np.float32),
        )
    return model


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    tokens: TokenizedTexts,
    word_rows: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Run one gradient step on a batch's cross-entropy loss. Score all windows, but backpropagate only the top k."""
    codes, mask, offsets = tokens.windows(rows)
    batch_codes, unique_codes = pd.factorize(codes.ravel())
    batch_codes = batch_codes.reshape(codes.shape)
    vectors = model.embed(word_rows[unique_codes], *tokens.trigrams(unique_codes))
    logits = model.window_logits(vectors, batch_codes, mask)
    top_windows = _top_k_windows(logits, offsets)
    rank_weights = model.rank_weights()
    doc_logits = logits[top_windows] @ rank_weights
    d_doc_logits = (sigmoid(doc_logits) - labels) / len(labels)

    top_indices = top_windows.ravel()
    codes = codes[:, top_indices]
    batch_codes = batch_codes[:, top_indices]
    mask = mask[:, top_indices]
    d_logits = np.outer(d_doc_logits, rank_weights).ravel()
    gradients, d_inputs = model.network.gradients(
        _build_network_inputs(vectors, batch_codes, mask), mask, d_logits
    )
    optimizer.step(
        gradients
        | {
            "ranks": d_doc_logits
            @ (logits[top_windows] - doc_logits[:, None])
            * rank_weights
        }
    )

    # Plain SGD updates each embedding in proportion to its frequency, which prevents overfitting to rare words.
    unpadded_codes = codes[mask]
    updates = -_EMBEDDING_RATE * d_inputs.mT[mask]
    trigrams, counts = tokens.trigrams(unpadded_codes)
    trigram_updates = updates[:, _WORD_WIDTH:] / counts[:, None].astype(np.float32)
    np.add.at(model.word_vectors, word_rows[unpadded_codes], updates[:, :_WORD_WIDTH])
    np.add.at(
        model.trigram_vectors, trigrams, np.repeat(trigram_updates, counts, axis=0)
    )


def _top_k_windows(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of each text's `TOP_K_WINDOWS` highest-scoring windows, repeating the last if it has fewer."""
    positions = np.minimum(
        offsets[:-1, None] + np.arange(TOP_K_WINDOWS), offsets[1:, None] - 1
    )
    return np.lexsort((-logits, parent_indices(offsets)))[positions]


def _init_model(
    tokens: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    clean_counts, toxic_counts = _count_distinct_contexts(tokens, labels)
    base_rate = min(
        (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2),
        _MARKER_PURITY,
    )
    log_likelihood_ratio = toxic_counts * np.log(
        _MARKER_PURITY / base_rate
    ) + clean_counts * np.log((1 - _MARKER_PURITY) / (1 - base_rate))
    total_counts = clean_counts + toxic_counts
    vocab_codes = np.argsort(-total_counts, kind="stable")[
        : min(MAX_VOCABULARY, np.count_nonzero(total_counts > 1))
    ]

    word_vectors = rng.normal(0, 0.01, (len(vocab_codes) + 1, _WORD_WIDTH)).astype(
        np.float32
    )
    word_vectors[1:, 0] = _MARKER_SCALE * sigmoid(
        log_likelihood_ratio[vocab_codes] - np.log(_WORDS_PER_MARKER)
    )
    trigram_vectors = rng.normal(0, 0.01, (1 << _TRIGRAM_BITS, _TRIGRAM_WIDTH)).astype(
        np.float32
    )
    network = AttentionBiGru.new(rng, _WORD_WIDTH + _TRIGRAM_WIDTH, _HIDDEN)
    rank_logits = np.zeros(TOP_K_WINDOWS, np.float32)
    return ToxicityModel(
        tokens.words.take(vocab_codes),
        word_vectors,
        trigram_vectors,
        network,
        rank_logits,
    )


def _count_distinct_contexts(tokens: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Count, per label and word, the texts where the word appears with a new left and a new right neighbor.

    Duplicates and near-duplicates of a toxic text therefore count once, so its rare words do not all become markers.
    """
    n_words = len(tokens.words)
    is_new_bigram = np.ones(len(tokens.codes) + 1, bool)
    # Partition bigrams by their first word to keep the hash table small.
    for partition in range(8):
        starts = np.flatnonzero(tokens.codes[:-1] % 8 == partition)
        bigrams = (
            tokens.codes[starts].astype(np.int64) * n_words + tokens.codes[starts + 1]
        )
        is_new_bigram[starts + 1] = ~pd.Index(bigrams).duplicated()
    new_context_positions = np.flatnonzero(is_new_bigram[:-1] & is_new_bigram[1:])
    rows = np.searchsorted(tokens.bounds, new_context_positions, "right") - 1
    rows, codes = np.divmod(
        pd.unique(rows * n_words + tokens.codes[new_context_positions]), n_words
    )
    return np.bincount(
        labels[rows] * np.int64(n_words) + codes, minlength=2 * n_words
    ).reshape(2, n_words)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
) -> TextScorer:
    """Train on a size-limited sample (see `collect_labelled_sample`). Apply the model with `score_text`."""
    return train_scorer(fit_toxicity, docs, labels, label, bound)
