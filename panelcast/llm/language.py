"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of the labelled texts per partition, then sums the partial counts. For inference, the
log-probability matrix is broadcast and each slice of texts is scored with a sparse matrix multiplication.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from panelcast.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    map_text_batches,
    apply_text_udf,
    rebatch_by_text_bytes,
    sanitize_text,
)

UNDETERMINED = "und"
# Limit on languages x features. Caps the broadcast matrix at 64 MB regardless of corpus size.
MAX_MATRIX_CELLS = 1 << 24

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes the character n-grams of a lower-cased text, for n from 1 to `longest`, into `2**bits` features."""

    longest: int = 4
    bits: int = 17

    @property
    def size(self) -> int:
        """The number of features. Also the sentinel feature index for n-grams that extend past the end of a text."""
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the column indices and row offsets of a CSR matrix of ones with one row per text."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        code_points = np.frombuffer(
            flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        hashes = np.ones(len(code_points), np.uint32)
        for shift in range(self.longest):
            hashes ^= hashes >> 15
            hashes += np.roll(code_points, -shift)
            hashes *= _HASH_MULTIPLIER
            features = (hashes >> (32 - self.bits)).astype(np.intp)
            features[np.maximum(offsets[1:, None] - np.arange(1, shift + 1), 0)] = (
                self.size
            )
            yield features, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier, holding log priors and per-language feature log-probabilities."""

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its posterior probability `score`, overwriting existing columns with those names.

        Each row is classified independently on its full text. Texts that are null or contain no letters get `und` and
        a score of 0, as do all texts if the model has no languages. Ties go to the language that sorts first.
        """
        default_language = lit(UNDETERMINED)
        default_score = lit(0.0)
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": default_language, "score": default_score}
            )
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        ngrams = self.ngrams
        languages = self.languages
        log_priors = self.log_priors

        def classify(texts: pa.Array) -> pa.Array:
            log_joint = (
                log_likelihoods(texts, ngrams, broadcast_log_probs.value) + log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            labels = pa.array(languages).take(log_joint.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, pa.array(posterior)], ["language", "posterior"]
            )

        predictions = docs.withColumn(
            "lang_pred",
            apply_text_udf(classify, "language string, posterior double", "text"),
        )
        has_letter = col("text").rlike(r"\p{L}")
        return predictions.withColumns(
            {
                "lang_pred": when(has_letter, col("lang_pred.language")).otherwise(
                    default_language
                ),
                "score": when(has_letter, col("lang_pred.posterior")).otherwise(
                    default_score
                ),
            }
        )


def log_likelihoods(
    texts: pa.Array, ngrams: CharacterNgrams, log_probabilities: np.ndarray
) -> np.ndarray:
    """Multiply sparse n-gram counts by the log-probability matrix, returning an array of shape (texts, languages)."""
    totals = np.zeros((len(log_probabilities), len(texts)))
    for features, offsets in ngrams.sparse_rows(texts):
        for total, weights in zip(totals, log_probabilities):
            total += np.add.reduceat(weights.take(features), offsets[:-1])
    return totals.T


def train_language_model(
    train_df: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the `text` and `lang` columns. Rows with a null in either are ignored; duplicate rows are counted."""
    train_df = train_df.select("text", col("lang").cast("string")).dropna()
    max_languages = MAX_MATRIX_CELLS // ngrams.size
    doc_counts = dict(
        train_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{ngrams.size} features allow for {max_languages} languages; choose fewer bits"
        )
    languages = sorted(doc_counts)

    indexed_df = train_df.select(
        (array_position(lit(languages).cast("array<string>"), col("lang")) - 1).alias(
            "language"
        ),
        sanitize_text("text").alias("text"),
    )
    partial_counts = map_text_batches(
        indexed_df, partial(_count_ngrams, ngrams=ngrams), "cell int, count long"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), ngrams.size), smoothing, float)
    counts.ravel()[total_counts["cell"].to_numpy()] += total_counts["count"].to_numpy()

    log_probabilities = np.zeros((len(languages), ngrams.size + 1), np.float32)
    log_probabilities[:, :-1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    class_counts = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        ngrams,
        languages,
        np.log(class_counts / max(class_counts.sum(), 1)),
        log_probabilities,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: CharacterNgrams
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(ngrams.size + 1, np.int64))
    for batch in rebatch_by_text_bytes(batches):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            for features, _ in ngrams.sparse_rows(
                batch["text"].filter(languages == language)
            ):
                counts[language] += np.bincount(features, minlength=ngrams.size + 1)
    for language, row in counts.items():
        nonzero = np.flatnonzero(row[:-1])
        yield pa.record_batch(
            {
                "cell": pa.array(language * ngrams.size + nonzero, pa.int32()),
                "count": row[nonzero],
            }
        )
