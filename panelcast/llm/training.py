"""Shared classifier utilities: size-limited sampling of labelled texts, the optimizer, and corpus scoring."""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from panelcast.functions.memory import release_memory
from panelcast.llm.batches import apply_text_udf, sanitize_text
from panelcast.sources.workspace import materialize

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the document count and total text bytes of a training sample."""

    documents: int = 4_000
    text_bytes: int = 12 << 20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their binary labels, sampled and ordered by a hash of `doc_id`.

    Rows with a missing id or text, or a label other than 0 or 1 (including null), are dropped. Rows are deduplicated,
    and conflicting labels resolve to 1. Only this sample is collected to the driver for training.
    """
    labels = labels.filter(col(label_col).cast("double").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    docs = docs.select("doc_id", "text")
    matched_labels = materialize(labels.join(docs, "doc_id", "left_semi"))
    id_hash = xxhash64("doc_id")
    negatives, positives = (
        matched_labels.filter(col("label") == label)
        .orderBy(id_hash)
        .limit(limits.documents)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    sampled_df = docs.join(broadcast(negatives.union(positives)), "doc_id").filter(
        text_bytes.between(1, limits.text_bytes)
    )
    sampled_df = materialize(
        sampled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    size_rows = sorted(
        sampled_df.select(
            id_hash.alias("draw"), "label", text_bytes.alias("size")
        ).collect()
    )
    for label in (0, 1):
        class_rows = [row for row in size_rows if row.label == label]
        n_within_limit = bisect_right(
            list(accumulate(row.size for row in class_rows)), limits.text_bytes
        )
        if n_within_limit < len(class_rows):
            sampled_df = sampled_df.filter(
                (col("label") != label) | (id_hash < class_rows[n_within_limit].draw)
            )
    sample = (
        sampled_df.select(
            id_hash.alias("draw"), "label", sanitize_text("text").alias("text")
        )
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


class TextScorer(Protocol):
    """A trained classifier."""

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""


def train_scorer(
    fit: Callable,
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
) -> TextScorer:
    """Fit a model on the output of `collect_labelled_sample`, then release the memory used for training."""
    model = fit(*collect_labelled_sample(docs, labels, label_col, limits))
    release_memory()
    return model


@dataclass(frozen=True)
class ConstantScorer:
    """Fallback for a sample that lacks a class. Predicts the smoothed positive rate, or 0.5 if there are no labels."""

    positives: int
    total: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the same probability for each text."""
        return np.full(len(texts), (self.positives + 1) / (self.total + 2))


def score_text(model: TextScorer, text: Column | str = "text") -> Column:
    """Score the full text of each row. The model is serialized with the tasks.

    Null text is scored as an empty string. No other column is read, so identical texts get identical scores.
    """
    return apply_text_udf(
        lambda texts: pa.array(model.scores(texts), pa.float64()), "double", text
    )


def balanced_batches(
    labels: np.ndarray, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield one batch of row indices per step, sampling half from each class."""
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(steps):
        yield np.concatenate(
            [rng.choice(rows, batch_size // 2) for rows in rows_by_class]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return LeCun normal weights, which preserve input variance. The last axis is the fan-in."""
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


class Adam:
    """Adam with decoupled weight decay (AdamW) and linear learning rate decay to zero. Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, steps: int, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._done = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step using the given gradients."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self._done)
                / (np.sqrt(second_moment / (1 - 0.99**self._done)) + 1e-8)
            )
            self._weights[name] -= learning_rate * (
                direction + self._decay * self._weights[name]
            )
