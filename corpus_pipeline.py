"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other tables. All
stages except the last preserve the input columns. Each stage's output is written to Parquet and read back, so
upstream stages are never recomputed.

Edge cases are handled as documented by each operator. In summary: text that is null or contains no words fails the
quality filter, duplicate rows are dropped, other nulls and extra columns pass through, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from panelcast.llm import quality
from panelcast.llm.decontamination import find_benchmark_matches, drop_contaminated
from panelcast.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.secret_scan import REDACTED, train_secret_scanner
from panelcast.llm.starter_findings import generate_synthetic_findings
from panelcast.llm.training import score_text
from panelcast.sources.tables import read_table, write_table
from panelcast.sources.workspace import generate_run_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents that score below the threshold."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score_text(model) >= quality.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for the redacted documents."""
    scanner = train_secret_scanner(generate_synthetic_findings(spark))
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return scanner.redact(docs, path="source").withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a 1,024-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing results under `output` (default: a new shared directory)."""
    output = output or generate_run_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), f"{output}/{name}", mode="errorifexists"
        )
    return docs
