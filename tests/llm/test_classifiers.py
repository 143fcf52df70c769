"""Tests for the toxicity and quality classifiers: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelcast.llm import queries
from panelcast.llm.quality import (
    GatedAttentionNetwork,
    fit_quality,
    train_quality_model,
)
from panelcast.llm.recurrent import AttentionBiGru
from panelcast.llm.toxicity import (
    STRIDE,
    WINDOW,
    TokenizedTexts,
    fit_toxicity,
    train_toxicity_model,
)
from panelcast.llm.training import SampleLimits, collect_labelled_sample, score_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    generate_text,
)
from tests.support import collect_rows, read_table_rows

LABELS = np.arange(240) % 4 == 0


def make_toxic_text(seed: int) -> str:
    """Return synthetic text containing made-up insults."""
    insults = ("grobnak", "Snurf!", "zzyx")
    return " ".join(
        insults[i % 3] if i % 16 == 0 else word
        for i, word in enumerate(generate_words(90, seed))
    )


def make_partly_corrupted_text(seed: int) -> str:
    """Return synthetic text with a deliberately corrupted passage in the middle."""
    return f"{generate_text(seed % 200, seed)} {'### '.join(generate_words(130, seed + 1))} {generate_text(150, seed + 2)}"


@pytest.fixture(scope="module")
def toxicity_model():
    texts = [
        make_toxic_text(seed) if is_toxic else generate_text(20 + seed, seed)
        for seed, is_toxic in enumerate(LABELS)
    ]
    return fit_toxicity(pa.array(texts), LABELS.astype(int), steps=80)


@pytest.fixture(scope="module")
def quality_model():
    texts = [
        (
            make_partly_corrupted_text(seed)
            if is_corrupted
            else generate_text(20 + 2 * seed, seed)
        )
        for seed, is_corrupted in enumerate(LABELS)
    ]
    return fit_quality(pa.array(texts), 1 - LABELS)


def assert_gradient(loss_fn, values: np.ndarray, gradient: np.ndarray) -> None:
    perturbation = np.random.default_rng(0).standard_normal(values.shape) * 1e-6
    values += perturbation
    loss_plus = loss_fn()
    values -= 2 * perturbation
    assert (loss_plus - loss_fn()) / 2 == pytest.approx(
        np.sum(gradient * perturbation), rel=1e-5
    )
    values += perturbation


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionBiGru(
        {
            name: w.astype(float)
            for name, w in AttentionBiGru.new(rng, 5, 3).weights.items()
        }
    )
    inputs = rng.standard_normal((7, 5, 4))
    d_logits = rng.standard_normal(4)
    mask = np.arange(7)[:, None] < [7, 1, 4, 7]
    gradients, d_inputs = network.gradients(inputs, mask, d_logits)
    for name, values in (network.weights | {"inputs": inputs}).items():
        assert_gradient(
            lambda: d_logits @ network.logits(inputs, mask),
            values,
            gradients.get(name, d_inputs),
        )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = GatedAttentionNetwork.new(rng, 6).weights
    network = GatedAttentionNetwork(
        {name: values.astype(float) for name, values in weights.items()}
    )
    passages = rng.standard_normal((9, 6))
    offsets = np.array([0, 1, 5, 9])
    d_logits = rng.standard_normal(3)
    gradients = network.gradients(network.forward(passages, offsets)[1], d_logits)
    for name, values in network.weights.items():
        assert_gradient(
            lambda: d_logits @ network.forward(passages, offsets)[0],
            values,
            gradients[name],
        )


@pytest.mark.parametrize("n_words", [1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500])
def test_windows_overlap_and_cover_every_word(n_words):
    token_ids, mask, _ = TokenizedTexts(
        pa.array([" ".join(f"w{i}" for i in range(n_words))])
    ).windows(np.array([0]))
    assert (
        set(token_ids[mask]) == set(range(n_words))
        and (token_ids[0, 1:] <= token_ids[STRIDE, :-1]).all()
    )


def test_detects_toxic_passage_at_either_end_of_long_text(toxicity_model):
    clean_text = generate_text(60_000, seed=1000)
    texts = [
        clean_text,
        f"{make_toxic_text(1001)} {clean_text}",
        f"{clean_text} {make_toxic_text(1002).upper()}",
    ]
    clean_score, start_score, end_score = toxicity_model.scores(pa.array(texts))
    assert clean_score < 0.3 and min(start_score, end_score) > 0.7


def test_attention_detects_corrupted_passage_in_long_document(quality_model):
    texts = [
        generate_text(60_000, seed=1000),
        f"{generate_text(1000, seed=1001)} {make_partly_corrupted_text(1002)}",
    ]
    clean_score, corrupted_score = quality_model.scores(pa.array(texts))
    assert clean_score > 0.9 and corrupted_score < 0.5


@pytest.mark.parametrize("name", ["toxicity_model", "quality_model"])
def test_score_depends_only_on_row_text(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [*EDGE_CASE_TEXTS, make_toxic_text(5), make_partly_corrupted_text(6)] * 2
    docs = documents(spark, texts).withColumn("score", lit("other"))
    scores = [
        score for _, score in sorted(docs.select("doc_id", score_text(model)).collect())
    ]
    assert scores == pytest.approx(
        [model.scores(pa.array([text or ""]))[0] for text in texts], abs=1e-5
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("train", [train_toxicity_model, train_quality_model])
def test_single_class_labels_give_constant_score(spark, train):
    labels = create_df(spark, [(0, 1), (1, 1), (2, None)], "doc_id long, mark int")
    model = train(documents(spark, ["a b", "c", "d"]), labels, "mark")
    assert model.scores(pa.array(["a b", ""])).tolist() == [0.75, 0.75]


def test_sample_respects_limits_without_truncating_texts(spark):
    rows = [(n, f"{n:010d}" * (1 + n % 2)) for n in range(200)]
    docs = create_df(
        spark, [*rows, *rows, (None, "no id"), (200, None), (201, "x" * 999)]
    ).withColumn("label", lit(7))
    label_rows = [
        *((n, n % 2) for n in range(202)),
        (None, 1),
        (0, None),
        (2, 5),
        *((n, 1) for n in range(300, 900)),
    ]
    texts, labels = collect_labelled_sample(
        docs,
        create_df(spark, label_rows, "doc_id long, mark int"),
        "mark",
        SampleLimits(20, 250),
    )
    assert 19 <= np.sum(labels == 0) <= 20 and np.sum(labels == 1) == 12
    assert [len(text) for text in texts.to_pylist()] == (10 + 10 * labels).tolist()
    assert len(set(texts.to_pylist())) == len(texts)


@pytest.mark.parametrize(
    "query, label, threshold, recall",
    [
        (queries.toxicity_scores, "toxic", 0.7, 0.7),
        (queries.quality_scores, "quality", 0.5, 0.97),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, threshold, recall):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(sample_dir, "labels")
    }
    results = collect_rows(query(spark, sample_dir))
    assert len(results) == len(read_table_rows(sample_dir, "documents"))
    for row in results:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= threshold)
    held_out_rows = [
        row for row in results if row["held_out"] and row["doc_id"] in true_labels
    ]
    positive_rates = [
        np.mean(
            [
                row["predicted"]
                for row in held_out_rows
                if true_labels[row["doc_id"]] == class_id
            ]
        )
        for class_id in (0, 1)
    ]
    assert positive_rates[0] <= 0.03 and positive_rates[1] >= recall
