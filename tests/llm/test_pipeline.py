"""End-to-end tests for the pipeline stages and queries, including edge-case rows and empty tables."""

import re
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelcast.llm import queries
from panelcast.llm.__main__ import main
from panelcast.llm.tokens import read_tokenizer
from tests.llm.corpus import find_duplicate_groups
from tests.support import group_rows, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "benchmark", "embeddings", "conversations"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_cli_runs_query_and_does_not_overwrite_output(spark, sample_dir, tmp_path):
    args = [
        "benchmark_contamination",
        f"--tables={sample_dir}",
        f"--output={tmp_path / 'report'}",
    ]
    main(args)
    assert pq.read_table(tmp_path / "report").num_rows == len(
        read_table_rows(sample_dir, "documents")
    )
    with pytest.raises(Exception, match="already exists"):
        main(args)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    rows = read_table_rows(sample_dir, "documents")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    high_quality_rows = [row for row in rows if labels.get(row["doc_id"]) == 1]
    long_text = " ".join(
        reversed(" ".join(row["text"] for row in high_quality_rows).split(" "))
    )
    edge_cases = [(-1, None), (-2, ""), (-3, long_text), (None, long_text[:2000])]
    rows += [
        *high_quality_rows[:5],
        *(
            dict.fromkeys(rows[0]) | {"doc_id": doc_id, "text": text}
            for doc_id, text in edge_cases
        ),
    ]
    rows = [
        row | dict.fromkeys(("score", "kept", "row", "length"), "mine") for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{table}.parquet", tmp_path)

    chunks = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(row) == list(rows[0]) and row["kept"] == "mine"
        for output in stage_outputs
        for row in output
    )
    filtered, deduplicated, decontaminated, redacted = (
        {row["doc_id"]: row["text"] for row in output} for output in stage_outputs
    )

    assert (
        np.mean([(doc_id in filtered) == label for doc_id, label in labels.items()])
        > 0.99
    )
    assert {-3, None} <= filtered.keys() and not {-1, -2} & filtered.keys()
    texts_with_id = {
        doc_id: text for doc_id, text in filtered.items() if doc_id is not None
    }
    assert deduplicated.keys() == {
        None,
        *find_duplicate_groups(texts_with_id, 80).values(),
    } and len(stage_outputs[1]) == len(deduplicated)

    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in items)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & decontaminated.keys()
        and len(decontaminated) >= len(deduplicated) - 2 * len(contaminated_ids)
    )

    expected_redacted = {
        doc_id: re.sub(r'(?<=token = ")\w+', "<SECRET>", text)
        for doc_id, text in decontaminated.items()
    }
    assert (
        expected_redacted != decontaminated and redacted.keys() == decontaminated.keys()
    )
    assert all(
        redacted[doc_id] == expected_redacted[doc_id]
        for doc_id in decontaminated.keys() - {-3, None}
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in stage_outputs[3]
        if row["doc_id"] not in (-3, None)
    )

    tokenizer = Tokenizer.from_str(read_tokenizer())
    unpacked = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(chunk["ids"] for chunk in doc_chunks), "<u4")[
                :-1
            ].tolist()
        )
        for doc_id, doc_chunks in group_rows(chunks, "doc_id", "start").items()
    }
    assert unpacked == redacted
