"""Named queries for the corpus operators. Each takes a SparkSession and a directory of input tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from panelcast.llm import quality, toxicity
from panelcast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from panelcast.llm.language import train_language_model
from panelcast.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from panelcast.llm.packing import pack_documents
from panelcast.llm.pivot_search import quantize_vector, top_inner_products
from panelcast.llm.quotations import thread_messages, render_transcripts
from panelcast.llm.secret_scan import train_secret_scanner
from panelcast.llm.starter_findings import generate_synthetic_findings
from panelcast.llm.substring_dedup import remove_duplicate_substrings
from panelcast.llm.training import TextScorer, score_text
from panelcast.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, holding out one third of the labels, and score every document."""
    return _train_and_classify(
        spark, data_dir, toxicity.train_toxicity_model, toxicity.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model, holding out one third of the labels, and score every document."""
    return _train_and_classify(
        spark, data_dir, quality.train_quality_model, quality.QUALITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, in any order."""
    docs = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate credentials in the documents and whether the forest model classifies each as a secret."""
    scanner = train_secret_scanner(generate_synthetic_findings(spark))
    return scanner.scan(read_table(spark, data_dir, "documents"), path="source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, with vectors quantized to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 85% over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 20 words and hash each document's remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}+|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as transcripts in reply order, with quoted text removed."""
    return render_transcripts(
        thread_messages(read_table(spark, data_dir, "conversations"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier, holding out one fifth of the documents, and predict every document's language."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk with its sequence, offset and checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), digest=crc32)
    checksum = col("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _train_and_classify(
    spark: SparkSession,
    data_dir: str,
    train: Callable[[DataFrame, DataFrame], TextScorer],
    threshold: float,
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train(docs, read_table(spark, data_dir, "labels").filter(~is_held_out))
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), score_text(model).alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


QUERIES = (
    toxicity_scores,
    quality_scores,
    benchmark_contamination,
    secret_findings,
    nearest_embeddings,
    near_duplicates,
    substring_dedup,
    chat_transcripts,
    document_languages,
    packed_pieces,
)
