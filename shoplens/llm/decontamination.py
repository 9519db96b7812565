"""Benchmark items in training texts: BM25 retrieval with block-max pruning, then a check of question and answer.

The items are indexed: every block of neighbouring items has the BM25 weights of
its terms and the largest weight of each.  Every passage of every text is a query.
An item can only reach the threshold if the passage holds one of its weightiest
terms, so only blocks listed under such terms are looked at.  Where the sum of the
passage's block maxima stays below the threshold the block is skipped; in the other
blocks every item above the threshold is a candidate.
A candidate counts as a leak when the text repeats both its question and its answer:
most of the five-word shingles, or most of the words in order, so that a few edits do
not hide an item.  A question or answer of under five words must be there unedited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pieces import plain_words

#: Passages are two neighbouring segments of this many words; longer items are indexed in parts of this size.
SEGMENT = 64
#: Items whose weights lie together in a block.
BLOCK = 8
#: Share of its own best BM25 score that an item must reach.
LEAST_SCORE = 0.8
#: Share of the question, and of the answer, that the text must repeat.
LEAST_OVERLAP = 0.8
#: Words of items in one index, about 40 bytes each; more items are searched in several passes.
INDEX_WORDS = 4_000_000
K1, B = 1.2, 0.75
#: Slack of sums of weights for rounding.
ROUNDING = 1e-5


def words_of(text: str | None) -> list[bytes]:
    return plain_words((text or "").lower())


def halves(items: DataFrame) -> DataFrame:
    """Items without marked answers: the first half of the words as question, the rest as answer."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    half = F.greatest(F.ceil(F.size(words) / 2).cast("int"), F.lit(1))
    return items.select("item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
                        F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def shingles_of(words: np.ndarray, size: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[i:len(words) - size + 1 + i].tolist() for i in range(size))))


def in_order(part: np.ndarray, text: np.ndarray) -> float:
    """Share of the words of ``part`` that some passage of ``text`` keeps: 1 less the changed, missing and added ones.

    One changed word costs one word here, but up to five shingles.
    """
    places = np.arange(len(text) + 1)
    edits = np.zeros(len(text) + 1, np.int64)  # fewest edits of the words so far for a passage that ends at each place
    for word in part:
        after = edits + 1
        np.minimum(after[1:], edits[:-1] + (text != word), out=after[1:])
        edits = np.minimum.accumulate(after - places) + places
    return 1 - int(edits.min()) / len(part) if len(part) else 1.0


class ItemIndex:
    """Inverted index of benchmark items with the largest weight of every term in every block."""

    def __init__(self, items: list[tuple[int, str | None, str | None]]):
        self.terms: dict[bytes, int] = {}
        number = lambda text: np.array([self.terms.setdefault(w, len(self.terms)) for w in words_of(text)], np.int64)
        self.items = [(i, number(q), number(a)) for i, q, a in items]
        entries = []
        for n, (_, question, answer) in enumerate(self.items):
            words = np.concatenate([question, answer])
            entries += [(n, words[at:at + SEGMENT]) for at in range(0, len(words), SEGMENT)]
        entries.sort(key=lambda entry: len(entry[1]))  # alike items share a block, which keeps its maxima low
        self.item = np.array([n for n, _ in entries], np.int64)
        spread = np.zeros(len(self.terms) + 1)
        for _, words in entries:
            spread[np.unique(words)] += 1
        mean = sum(len(words) for _, words in entries) / max(1, len(entries))
        self.blocks, listed = [], []
        for start in range(0, len(entries), BLOCK):
            cells = []
            for column, (_, words) in enumerate(entries[start:start + BLOCK]):
                terms, n = np.unique(words, return_counts=True)
                scores = np.log(1 + (len(entries) - spread[terms] + 0.5) / (spread[terms] + 0.5)) * n * (K1 + 1) / (
                    n + K1 * (1 - B + B * len(words) / mean))
                scores /= scores.sum()
                cells.append((terms, np.full(len(terms), column, np.int8), scores.astype(np.float32)))
                order = np.argsort(-scores, kind="stable")  # without the first of these the threshold is out of reach
                needed = np.searchsorted(np.cumsum(scores[order]), 1 - LEAST_SCORE + ROUNDING) + 1
                listed.append((terms[order[:needed]], len(self.blocks)))
            terms, columns, weights = (np.concatenate(x) for x in zip(*cells))
            distinct, place = np.unique(terms, return_inverse=True)
            maxima = np.zeros(len(distinct), np.float32)
            np.maximum.at(maxima, place, weights)
            self.blocks.append((distinct, maxima, terms, columns, weights))
        pairs = np.unique(np.array([(t, block) for terms, block in listed for t in terms.tolist()], np.int64).reshape(-1, 2), axis=0)
        self.listed = pairs[:, 1]  # blocks of the weighty terms, by term
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 2))

    def numbered(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words; those of no item share one."""
        unknown, get = len(self.terms), self.terms.get
        return np.array([get(w, unknown) for w in words], np.int64)

    def candidates(self, terms: np.ndarray) -> set[int]:
        """Items that some passage of a text, given as word numbers, scores above the threshold."""
        n = self.first[terms + 1] - self.first[terms]
        at = np.flatnonzero(n)
        n = n[at]
        blocks = self.listed[np.repeat(self.first[terms[at]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        segments = np.repeat(at // SEGMENT, n)
        last = max(0, -(-len(terms) // SEGMENT) - 2)  # a passage is a segment and the next one
        pairs = np.concatenate([np.minimum(segments, last), np.maximum(segments - 1, 0)]) * len(self.blocks) + np.tile(blocks, 2)
        found: set[int] = set()
        held, passage = np.zeros(len(self.terms) + 1, bool), -1
        for pair in np.unique(pairs).tolist():
            if pair // len(self.blocks) != passage:
                passage = pair // len(self.blocks)
                held[:] = False
                held[terms[passage * SEGMENT:(passage + 2) * SEGMENT]] = True
            block = pair % len(self.blocks)
            distinct, maxima, cells, columns, weights = self.blocks[block]
            if maxima[held[distinct]].sum() >= LEAST_SCORE - ROUNDING:
                scores = np.bincount(columns, weights * held[cells])
                found.update(self.item[np.flatnonzero(scores >= LEAST_SCORE - ROUNDING) + block * BLOCK].tolist())
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float]]:
        """Items that the text repeats: id, question overlap and answer overlap, each by the measure that accepts it."""
        words = words_of(text)
        if not words or not self.items:
            return []
        found = []
        shingles: dict[int, set[tuple[int, ...]]] = {}
        terms = self.numbered(words)

        def repeated(part: np.ndarray) -> float:
            size = min(5, max(1, len(part)))
            if size not in shingles:
                shingles[size] = shingles_of(terms, size)
            own = shingles_of(part, size)
            share = len(own & shingles[size]) / len(own) if own else 1.0
            return share if share >= LEAST_OVERLAP else max(share, in_order(part, terms))

        for n in sorted(self.candidates(terms)):
            item, question, answer = self.items[n]
            shares = repeated(question), repeated(answer)
            if min(shares) >= LEAST_OVERLAP:
                found.append((item, *shares))
        return found


def find_leaks(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, question_overlap, answer_overlap), one per document and item that it repeats.

    ``items`` has columns item_id, question and answer.  They are indexed in
    groups of about ``INDEX_WORDS`` words, so what is broadcast has a bound; the
    documents are read once for each group.  Null and blank texts or items never match.
    """
    size = F.size(F.split(F.concat_ws(" ", "question", "answer"), r"\s+"))
    items = items.filter("trim(concat_ws(' ', question, answer)) <> ''")
    groups = 1 + (items.agg(F.sum(size)).first()[0] or 0) // INDEX_WORDS
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    result = None
    for group in range(groups):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).select("item_id", "question", "answer")
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows.collect()]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(d, *leak) for d, t in zip(batch.doc_id, batch.text) for leak in index.value.leaks(t)],
                                   columns=["doc_id", "item_id", "question_overlap", "answer_overlap"])
        found = documents.mapInPandas(search, schema)
        result = found if result is None else result.union(found)
    return result.distinct()
