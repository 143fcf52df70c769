"""Document quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded independently, gated attention
learns which passages matter, and their weighted mean is scored. This helps keep a low-quality passage from being
averaged out in a long document, and a line of boilerplate from penalising a good one.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_texts_by_bytes,
)
from panelcast.llm.training import (
    Adam,
    ConstantScorer,
    SampleLimits,
    TextScorer,
    Weights,
    balanced_batches,
    init_weights,
    sigmoid,
    train_scorer,
)
from panelcast.llm.words import RunningHash, mix64, split_on_whitespace

QUALITY_THRESHOLD = 0.5
PASSAGE_WORDS = 64

# Byte classes counted per passage. All other bytes fall into one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_LONGEST_WORD = 16
_WORD_BUCKETS = 32
_PHRASE_WORDS = 4
# Prevents standardisation from amplifying features with near-zero variance in the sample.
_MIN_FEATURE_STD = 0.1
# Scale of the Gaussian noise added to standardised features during training, to avoid overfitting small samples.
_JITTER = 0.5


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages of at most `PASSAGE_WORDS` words and extract their features.

    Features are the relative frequencies of byte classes, word lengths and hashed words; the rates of consecutive
    repeated words, words repeated within the passage and n-grams repeated within the document; and the passage length.
    A text without words has no passages. Returns the feature matrix (one row per passage) and its row offsets by text.
    """
    words = split_on_whitespace(texts)
    n_passages = -(-words.counts // PASSAGE_WORDS)
    offsets = lengths_to_offsets(n_passages)
    text_indices = parent_indices(offsets)
    total_passages = offsets[-1]
    first_words = (
        words.bounds[text_indices]
        + concat_ranges(0, n_passages)
        * words.counts[text_indices]
        // n_passages[text_indices]
    )
    word_offsets = np.append(first_words, len(words.starts))
    passage_indices = parent_indices(word_offsets)
    n_words = np.diff(word_offsets)

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        return (
            np.bincount(
                rows * n_bins + bins, minlength=total_passages * n_bins
            ).reshape(total_passages, n_bins)
            / totals[:, None]
        )

    first_bytes = words.starts[first_words]
    n_bytes = words.ends[word_offsets[1:] - 1] - first_bytes
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )[concat_ranges(first_bytes, n_bytes)]

    word_hashes = words.hashes()
    ngram_starts, ngram_offsets = words.windows(_PHRASE_WORDS)
    ngram_hashes = RunningHash(word_hashes).of(ngram_starts, _PHRASE_WORDS) + mix64(
        parent_indices(ngram_offsets).astype(np.uint64)
    )
    repetition_rows = (
        passage_indices[~run_start_mask(words.codes, passage_indices)],
        passage_indices[
            pd.Index(passage_indices * len(words.vocabulary) + words.codes).duplicated()
        ],
        passage_indices[ngram_starts[pd.Index(ngram_hashes).duplicated()]],
    )
    features = [
        compute_frequencies(
            np.repeat(np.arange(total_passages), n_bytes),
            byte_classes,
            len(_BYTE_CLASSES) + 1,
            n_bytes,
        ),
        compute_frequencies(
            passage_indices,
            np.minimum(words.ends - words.starts, _LONGEST_WORD) - 1,
            _LONGEST_WORD,
            n_words,
        ),
        compute_frequencies(
            passage_indices,
            (word_hashes % _WORD_BUCKETS).view(np.int64),
            _WORD_BUCKETS,
            n_words,
        ),
        *(compute_frequencies(rows, 0, 1, n_words) for rows in repetition_rows),
        n_words[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), offsets


@dataclass
class GatedAttentionNetwork:
    """Encodes passages, pools each bag with gated attention, and scores the pooled representation."""

    weights: Weights

    @classmethod
    def new(
        cls,
        rng: np.random.Generator,
        input_dim: int,
        hidden_dim: int = 32,
        attention_dim: int = 16,
    ):
        """Return a network with randomly initialised weights."""
        shapes = {
            "encode": (hidden_dim, input_dim),
            "value": (attention_dim, hidden_dim),
            "gate": (attention_dim, hidden_dim),
        }
        shapes |= {"attend": (attention_dim,), "classify": (hidden_dim,)}
        biases = {
            "encode_bias": np.zeros(hidden_dim, np.float32),
            "classify_bias": np.zeros(1, np.float32),
        }
        return cls(
            {name: init_weights(rng, *shape) for name, shape in shapes.items()} | biases
        )

    def forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return each bag's logit and the activations needed by `gradients`. Bags must not be empty."""
        w = self.weights
        bag_indices = parent_indices(offsets)
        bag_starts = offsets[:-1]
        encoded = np.maximum(features @ w["encode"].T + w["encode_bias"], 0)
        value = np.tanh(encoded @ w["value"].T)
        gate = sigmoid(encoded @ w["gate"].T)
        energy = (value * gate) @ w["attend"]
        attention = np.exp(
            energy - np.maximum.reduceat(energy, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return pooled @ w["classify"] + w["classify_bias"], (
            features,
            bag_indices,
            encoded,
            value,
            gate,
            attention,
            pooled,
        )

    def gradients(self, activations: tuple, d_logits: np.ndarray) -> Weights:
        """Backpropagate the loss gradient with respect to the logits and return the weight gradients."""
        w, (features, bag_indices, encoded, value, gate, attention, pooled) = (
            self.weights,
            activations,
        )
        weighted_d_logits = d_logits[bag_indices] * attention
        d_energy = weighted_d_logits * ((encoded - pooled[bag_indices]) @ w["classify"])
        d_gated = d_energy[:, None] * w["attend"]
        d_value = d_gated * gate * (1 - value**2)
        d_gate = d_gated * value * gate * (1 - gate)
        d_encoded = (
            weighted_d_logits[:, None] * w["classify"]
            + d_value @ w["value"]
            + d_gate @ w["gate"]
        ) * (encoded > 0)
        return {
            "encode": d_encoded.T @ features,
            "encode_bias": d_encoded.sum(axis=0),
            "value": d_value.T @ encoded,
            "gate": d_gate.T @ encoded,
            "attend": d_energy @ (value * gate),
            "classify": d_logits @ pooled,
            "classify_bias": d_logits.sum(keepdims=True),
        }


@dataclass
class QualityModel:
    """A trained network and the statistics used to standardise its input features."""

    network: GatedAttentionNetwork
    centre: np.ndarray
    spread: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being high quality, using all its passages; 0 if it has no words."""
        features, offsets = passage_features(texts)
        scores = np.zeros(len(texts))
        logits, _ = self.network.forward(
            (features - self.centre) / self.spread, np.unique(offsets)
        )
        scores[np.diff(offsets) > 0] = sigmoid(logits.astype(float))
        return scores


def fit_quality(
    texts: pa.Array, labels: np.ndarray, steps: int = 800, seed: int = 0
) -> TextScorer:
    """Train on in-memory texts, skipping those without words. Return a constant scorer if a class is then missing."""
    feature_batches = [
        passage_features(texts[span]) for span in split_texts_by_bytes(texts)
    ]
    bag_sizes = np.concatenate(
        [np.empty(0, np.int64), *(np.diff(offsets) for _, offsets in feature_batches)]
    )
    labels = labels[bag_sizes > 0]
    bag_sizes = bag_sizes[bag_sizes > 0]
    if len(np.unique(labels)) < 2:
        return ConstantScorer(int(labels.sum()), len(labels))
    features = np.vstack([rows for rows, _ in feature_batches])
    bag_offsets = lengths_to_offsets(bag_sizes)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + _MIN_FEATURE_STD
    features = (features - mean) / std

    rng = np.random.default_rng(seed)
    network = GatedAttentionNetwork.new(rng, features.shape[1])
    optimiser = Adam(network.weights, rate=0.01, steps=steps, decay=0.3)
    for bag_indices in balanced_batches(labels, 64, steps, rng):
        batch = features[
            concat_ranges(bag_offsets[bag_indices], bag_sizes[bag_indices])
        ]
        batch += _JITTER * rng.standard_normal(batch.shape, np.float32)
        logits, activations = network.forward(
            batch, lengths_to_offsets(bag_sizes[bag_indices])
        )
        optimiser.step(
            network.gradients(
                activations,
                (sigmoid(logits) - labels[bag_indices].astype(np.float32))
                / len(bag_indices),
            )
        )
    return QualityModel(network, mean, std)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
) -> TextScorer:
    """Train a quality model on a size-limited sample of the labelled documents.

    See `collect_labelled_sample` for the sampling. Apply the model with `score_text`.
    """
    return train_scorer(fit_quality, docs, labels, label, bound)
