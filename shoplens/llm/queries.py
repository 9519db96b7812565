"""Operators of this package bound to the tables of a folder and to production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (bpe, centroids, chat, close_vectors, decontamination, language, licences, near_duplicates,
                          quality_model, quality_rules, secret_scan, token_counts)
from shoplens.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(sf_dir, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, chosen by their id, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    items = decontamination.halves(read(spark, sf_dir, "benchmark"))
    return decontamination.find_leaks(read(spark, sf_dir, "documents"), items)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read(spark, sf_dir, "documents"))


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation that no longer one contains, rendered for training."""
    return chat.render(chat.maximal_conversations(read(spark, sf_dir, "conversations")))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return bpe.encoding_digests(read(spark, sf_dir, "documents"), word_tokenizer()).select("doc_id", "encoding.*")


def rule_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and the verdict of the quality rules."""
    checked = quality_rules.check_quality(read(spark, sf_dir, "documents"))
    return checked.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                          "measures.n_dup_lines", "measures.n_repeat_words",
                          (F.size("broken_base") > 0).alias("base_failed"), "kept", "broken")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the others' labels."""
    documents = read(spark, sf_dir, "documents")
    model = language.train(documents.filter(~held_out()), "doc_id")
    return language.identify(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones."""
    documents, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    learnt = documents.filter(~held_out()).join(labels.select("doc_id", "quality"), "doc_id")
    scored = quality_model.score_quality(documents, quality_model.train(learnt, "doc_id"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_pieces(read(spark, sf_dir, "documents"), word_tokenizer()).select("doc_id", "pieces.*")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return licences.scan(read(spark, sf_dir, "documents")).select("doc_id", "notices.*")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of likely secrets in every document."""
    documents = read(spark, sf_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.train(documents))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every vector, with the inertia and a digest of the centroid of its cluster."""
    members, clusters = centroids.cluster_vectors(read(spark, sf_dir, "embeddings"))
    whole = clusters.agg(F.sum("inertia").alias("inertia"))
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                               F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return members.join(clusters.crossJoin(whole), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every vector; one vector of each group is kept."""
    found = close_vectors.close_vectors(read(spark, sf_dir, "embeddings"))
    return found.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
