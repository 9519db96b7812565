"""Corpus preparation: documents of a known language, without copies, benchmark leaks and secrets, as token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontamination, language, near_duplicates, secret_scan
from shoplens.llm.queries import read, word_tokenizer
from shoplens.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Least posterior probability of the predicted language.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    named = language.identify(docs, language.train(docs, "doc_id"))
    return named.filter((F.col("language.name") != language.UNDETERMINED)
                        & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)).select(COLUMNS)


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """Add ``row``, a number of its own for every document, as ids may be missing or repeated; stored, so that it stays."""
    return stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), label)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, that with the smallest id.

    Every row is a document of its own: one without an id stays unless it is a
    near duplicate, and of equal rows with one id a single row stays.
    """
    docs = numbered(docs, "numbered-for-groups")
    groups = near_duplicates.near_duplicates(docs, "row").withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = groups.join(docs.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first.row"), "row", "left_semi").select(COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, whether they have an id or not."""
    docs = numbered(docs, "numbered-for-leaks")
    leaks = decontamination.find_leaks(docs, decontamination.halves(read(spark, sf_dir, "benchmark")), "row")
    return docs.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets; the documents stay."""
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(docs, secret_scan.train(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text for training."""
    return bpe.encode(docs, word_tokenizer()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret masking", without_secrets),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
