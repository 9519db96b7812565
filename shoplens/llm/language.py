"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prediction for a text that is null or holds no letter.
UNDETERMINED = "und"
BUCKET_BITS = 16
#: Labelled texts that training reads, about; a larger table is thinned by a hash of the row's key.
TRAINING_ROWS = 20_000
#: Characters scored in one step.
STEP = 1 << 18


class LanguageModel(NamedTuple):
    """Log-probabilities by n-gram bucket (rows) and language (columns), and log-priors."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def ngram_buckets(text: str, bits: int = BUCKET_BITS) -> Iterator[np.ndarray]:
    """Hashed one- to three-character windows of the lower-cased text, in steps of bounded size."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    shift = np.uint32(32 - bits)
    for start in range(0, len(codes) - 2, STEP):
        part = codes[start:start + STEP + 2]
        one = (part + np.uint32(1)) * np.uint32(2654435761)
        two = (one[:-1] ^ part[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ part[2:]) * np.uint32(3266489917)
        yield np.concatenate((one[1:-1], two[:-1], three)) >> shift


def train(labelled: DataFrame, key: str, text: str = "text", language: str = "lang",
          max_rows: int = TRAINING_ROWS, bits: int = BUCKET_BITS) -> LanguageModel:
    """Fit the model on rows with a text and a language.

    N-grams are counted on the executors; the driver receives one row per
    language and bucket.  Without any labelled row the model knows no language.
    """
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    labelled = labelled.filter("language IS NOT NULL AND text IS NOT NULL")
    n = labelled.count()
    if n > max_rows:
        labelled = labelled.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < max(1, max_rows * 1_000_000 // n))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(batch.text, batch.language):
                total = counts.setdefault(name, np.zeros(1 << bits, np.int64))
                for buckets in ngram_buckets(t, bits):
                    total += np.bincount(buckets, minlength=1 << bits)
        for name, total in counts.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"language": name, "bucket": used, "n": total[used]})

    grams = labelled.select("language", "text").mapInPandas(count, "language string, bucket long, n long").groupBy(
        "language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    texts = {r.language: r.n for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    languages = sorted(texts)
    counts = np.full((1 << bits, len(languages)), 0.5)
    column = grams.language.map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    counts[grams.bucket.to_numpy(np.int64), column] += grams.n.to_numpy(np.float64)
    priors = np.array([texts[name] for name in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), np.log(priors / max(1, priors.sum())))


def classify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language of a text and its posterior probability; the first name wins a tie."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = model.priors.copy()
    for buckets in ngram_buckets(text):
        total += np.take(model.weights, buckets, axis=0).sum(0, dtype=np.float64)
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``: struct of the predicted name and its score from 0 to 1.

    A text that is null or holds no letter is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([classify(shared.value, t) for t in texts], columns=["name", "score"])
    return documents.withColumn("language", of(documents[text]))
