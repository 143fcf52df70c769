"""Tests that the random forest separates credentials from similar non-secrets and runs without Python UDFs.

All credentials in this file are fake.
"""

import re

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from panelcast.llm import secret_scan
from panelcast.llm.secret_scan import train_secret_scanner
from panelcast.llm.starter_findings import generate_synthetic_findings
from panelcast.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df
from tests.support import get_query_plan, collect_rows, read_table_rows

HEX_TOKEN = "9f3b61c07ad24e58b1c6d09e7f2a4853c1d7e6b0"
SECRET_CASES = {
    'then token = "{}" and on': HEX_TOKEN,
    'AND!! TOKEN = "{}"!! SO!!': HEX_TOKEN.upper(),
    "export MY_LONG_SERVICE_SECRET_KEY={}": "wQ7rTz2Kp9/Lm4Xc8VbN3hJd6+Fs1GaY5eUo0RiZ",
    "é🙂 Authorization: Bearer {}\nnext": "Zk3Pq8Lw2Xn7Rt5Vb9Mc4Hd6",
    "db password: {}": "t7Gq!x92Lp#4",
    "pasted by mistake {} into the chat": "tok_4Hq9ZxP2mL7vB8nR3cW6yK1dF5sJ",
}
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN} yesterday",
    "request 3f2b8c1e-9a4d-4e7b-8c21-5d6f7a8b9c0d failed",
    'api_key = "your_api_key_here"',
    "call createDefaultConnectionFactory in src/main/resources/application",
    "die Donaudampfschifffahrt, INTERNATIONALISATION and 4111222233334444",
    "Note: understandably see https://example.org/docs/getting-started",
]
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def scanner(spark):
    return train_secret_scanner(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_other_text(spark, scanner):
    texts = (
        [template.format(value) for template, value in SECRET_CASES.items()]
        + NON_SECRET_TEXTS
        + EDGE_CASE_TEXTS
    )
    expected = (
        [template.format("<SECRET>") for template in SECRET_CASES]
        + NON_SECRET_TEXTS
        + EDGE_CASE_TEXTS
    )
    docs = documents(spark, texts * 2).withColumns(
        dict.fromkeys(("row", "gaps", "path"), lit(None).cast("string"))
    )
    redacted_df = scanner.redact(docs, "path")
    assert redacted_df.columns == docs.columns
    assert [row.text for row in sorted(redacted_df.collect())] == expected * 2


def test_finding_offsets_are_correct_in_text_with_many_matches(spark, scanner):
    dense_text = "".join(
        f'🙂 token="{HEX_TOKEN}" commit {HEX_TOKEN[::-1]}\n' for _ in range(5000)
    )
    rows = [
        (1, dense_text),
        (2, f"key: {HEX_TOKEN}"),
        (2, f"key: {HEX_TOKEN}"),
        (None, f"the key: {HEX_TOKEN}"),
        (3, None),
    ]
    findings = collect_rows(
        scanner.scan(create_df(spark, rows).withColumn("value", lit(1)))
    )
    assert len(findings) == 10_002
    for finding in findings:
        assert (
            dict(rows)[finding["doc_id"]][finding["start"] : finding["end"]]
            == finding["value"]
        )
        assert finding["is_secret"] == (finding["value"] == HEX_TOKEN)


def test_detects_only_sample_corpus_secrets_without_python_udfs(
    spark, sample_dir, scanner
):
    docs = read_table(spark, sample_dir, "documents")
    findings = scanner.scan(docs, "source")
    expected = [
        (row["doc_id"], *match.span(1))
        for row in read_table_rows(sample_dir, "documents")
        for match in re.finditer(r'(?i)token = "(\w+)"', row["text"])
    ]
    secrets = findings.where("is_secret").select("doc_id", "start", "end")
    assert expected and sorted(secrets.collect()) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas|UDF|RDD", get_query_plan(findings))
    assert not re.search(
        "Python|Arrow|Pandas|UDF|RDD|Exchange",
        get_query_plan(scanner.redact(docs, "source")),
    )


def test_learns_path_rule_from_reviewed_findings(spark):
    labels_by_path = {"tests/a.py": False, "app/a.py": True}
    rows = [
        (f"{HEX_TOKEN}{n}", "key=", None, path, label)
        for n in range(60)
        for path, label in labels_by_path.items()
    ]
    invalid_rows = [
        (None, "", "", "", True),
        ("", "", "", "", True),
        (HEX_TOKEN, "", "", "", None),
    ]
    reviewed_df = create_df(spark, rows + invalid_rows, FINDINGS_SCHEMA)
    docs = create_df(
        spark,
        [(1, f"key={HEX_TOKEN}7", path) for path in labels_by_path],
        "doc_id long, text string, file string",
    )
    assert (
        dict(
            train_secret_scanner(reviewed_df)
            .scan(docs, "file")
            .select("path", "is_secret")
            .collect()
        )
        == labels_by_path
    )
    assert (
        train_secret_scanner(reviewed_df.limit(0))
        .scan(docs, "file")
        .where("is_secret")
        .count()
        == 2
    )


def test_tree_sql_matches_model_predictions(spark):
    features = "array(sin(id) * 1e-5, cos(id * 3), id % 2) AS features"
    training_df = spark.range(400).selectExpr(features, "id % 3 % 2 AS label")
    training_df = training_df.withColumn("vector", array_to_vector(col("features")))
    tree = DecisionTreeClassifier(featuresCol="vector", maxDepth=6).fit(training_df)
    expression = secret_scan._tree_to_sql(
        map(str.strip, tree.toDebugString.splitlines()[1:])
    )
    assert (
        tree.depth > 3
        and tree.transform(training_df).where(f"prediction != {expression}").isEmpty()
    )
