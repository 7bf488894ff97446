"""Jobs over the text tables. Each takes a session and the folder that holds the tables
as Parquet, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from turnstile.llm import archives, benchmarks, filter_audit, language_model, line_dedup, main_text, nearest, packing, permutation_index, repeats, shingle_join, source_divergence, toxicity
from turnstile.sources.store import workspace

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    return benchmarks.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives and lists the records read back."""
    records = archives.archive_round_trip(_table(spark, folder, "pages"), workspace(spark, "llm"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, by integer inner product."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels. With
    no label to learn from, every score is 0."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    score = F.coalesce("toxicity", F.lit(0.0))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes from earlier documents are cut."""
    cut = repeats.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate(F.zip_with("starts", "stops", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    apart = toxicity.held_out(F.col("doc_id"), 5, 1)
    scored, size = language_model.score_texts(docs, ~apart)
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"), "base_score", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return permutation_index.search(permutation_index.build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), 20)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_word_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))
