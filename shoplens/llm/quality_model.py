"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL-proximal."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pieces import pieces

FEATURE_BITS = 18
#: Labelled texts that training reads, about; a larger table is thinned by a hash of the row's key.
TRAINING_ROWS = 20_000
#: Parts of the training rows whose models are fitted side by side and averaged.
LEARNERS = 4
WORD = re.compile(r"\w+|[^\w\s]+")


@lru_cache(maxsize=200_000)
def _word_hash(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace"))


def features(text: str | None, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's hashed one- and two-word n-grams; the values have length 1.

    Runs of punctuation are words.  A word equal to one of the four before it
    is written as its distance, so repetition looks alike whatever is repeated.
    """
    found = [np.zeros(1, np.uint32)]
    for part in pieces(text or ""):
        words = np.array([_word_hash(w) for w in WORD.findall(part)], np.uint32)
        plain = words.copy()
        for back in (4, 3, 2, 1):
            words[back:][plain[back:] == plain[:-back]] = back
        one = words * np.uint32(2654435761)
        found += [one, (one[:-1] ^ words[1:]) * np.uint32(2246822519)]
    buckets, counts = np.unique(np.concatenate(found) >> np.uint32(32 - bits), return_counts=True)
    values = np.sqrt(counts)
    return buckets, values / np.sqrt((values ** 2).sum())


def ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], bits: int = FEATURE_BITS, passes: int = 3,
         alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates, one example at a time."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0) / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(passes):
        for i, x, label in examples:
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += gradient - (np.sqrt(n[i] + gradient ** 2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient ** 2
    return weights(slice(None))


def train(labelled: DataFrame, key: str, text: str = "text", label: str = "quality",
          max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit weights on rows with a label of 0 or 1; without any, all weights are zero."""
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    labelled = labelled.filter("label IS NOT NULL")
    n = labelled.count()
    if n > max_rows:
        labelled = labelled.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < max(1, max_rows * 1_000_000 // n))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("order")
        w = ftrl([(*features(t), y) for t, y in zip(part.text, part.label)])
        used = np.flatnonzero(w)
        return pd.DataFrame({"bucket": used, "weight": w[used]})

    order = F.xxhash64(F.lit("order"), "key")
    parts = labelled.select("text", "label", order.alias("order"), F.pmod(order, F.lit(LEARNERS)).alias("learner"))
    found = parts.groupBy("learner").applyInPandas(fit, "bucket long, weight double").groupBy("bucket").agg(
        (F.sum("weight") / LEARNERS).alias("weight")).toPandas()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[found.bucket.to_numpy(np.int64)] = found.weight
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``quality_score`` from 0 to 1, higher for texts likelier to be labelled 1.

    Null and empty texts are scored by the constant feature alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = np.array([shared.value[i] @ x for i, x in map(features, texts)], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
    return documents.withColumn("quality_score", of(documents[text]))
