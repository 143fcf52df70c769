"""Tests for Naive Bayes language identification: posterior probabilities and held-out accuracy."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from panelcast.llm.language import CharacterNgrams, train_language_model
from panelcast.llm.queries import document_languages
from tests.llm.corpus import documents, create_df
from tests.support import collect_rows, read_table_rows

LABELLED_SCHEMA = "text string, lang string"


def ngrams_of(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    results = collect_rows(document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in results} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in languages
    }
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]]
        for row in results
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 <= row["score"] <= 1 for row in results
    )


def test_posteriors_match_reference_and_texts_without_letters_are_undetermined(spark):
    training_rows = [("aba Éb", "xx"), ("aba Éb", "xx"), ("", "xx"), ("bcb 漢a", "yy")]
    ngrams = CharacterNgrams(bits=20)
    model = train_language_model(
        create_df(
            spark, [*training_rows, (None, "zz"), ("abc", None)], LABELLED_SCHEMA
        ),
        ngrams,
        1.0,
    )
    texts = [
        "c",
        "Ab",
        "漢",
        "cb é",
        None,
        "",
        "12 -- 3",
        "a " * 100 + "bcb " * 300_000,
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(("score", "lang_pred", "lang"), lit("other"))
    )
    results = sorted(
        model.identify(docs).select("doc_id", "lang_pred", "score").collect()
    )

    def joint_likelihood(text: str, language: str) -> float:
        language_texts = [
            training_text for training_text, label in training_rows if label == language
        ]
        counts = sum(map(ngrams_of, language_texts), Counter())
        likelihoods = (
            ((counts[ngram] + 1) / (counts.total() + ngrams.size)) ** n
            for ngram, n in ngrams_of(text).items()
        )
        return len(language_texts) * math.prod(likelihoods)

    for text, (_, language, score) in zip(texts[:4], results):
        assert score == pytest.approx(
            joint_likelihood(text, language)
            / (joint_likelihood(text, "xx") + joint_likelihood(text, "yy")),
            abs=1e-4,
        )
        assert score >= 0.5
    assert [row[1:] for row in results[4:]] == [("und", 0.0)] * 3 + [("yy", 1.0)]


def test_handles_ties_empty_training_data_and_oversized_model(spark):
    tied_df = create_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    assert train_language_model(tied_df).identify(documents(spark, ["same"])).first()[
        2:
    ] == ("a", 0.5)
    assert train_language_model(tied_df.limit(0)).identify(
        documents(spark, ["same"])
    ).first()[2:] == ("und", 0.0)
    with pytest.raises(ValueError, match="fewer bits"):
        train_language_model(tied_df, CharacterNgrams(bits=24))
