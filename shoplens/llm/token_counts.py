"""Greedy word-piece counts by a linear longest-match automaton.

The vocabulary is a trie.  A node that cannot go on has a failure link to the
node that remains after the longest pieces of its string are taken off, and the
number of pieces taken off, so a word is counted in one pass over its characters
without building a piece or stepping back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pieces import pieces
from shoplens.llm.words import WordSplitter, share_file, shared_file

#: Words whose count a worker keeps; beyond that it starts afresh.
CACHE_WORDS = 200_000


class LongestMatch:
    """Counts the pieces that taking the longest vocabulary entry again and again gives."""

    def __init__(self, vocabulary: set[str]):
        self.steps: list[dict[str, int]] = [{}]
        entries = set()
        for piece in vocabulary:
            node = 0
            for c in piece:
                if c not in self.steps[node]:
                    self.steps[node][c] = len(self.steps)
                    self.steps.append({})
                node = self.steps[node][c]
            entries.add(node)
        self.fail, self.popped = [-1] * len(self.steps), [0] * len(self.steps)
        level = [(0, c, child) for c, child in self.steps[0].items()]
        while level:
            for parent, c, node in level:
                if node in entries:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at >= 0 and c not in self.steps[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.steps[at][c], popped
            level = [(node, c, child) for _, _, node in level for c, child in self.steps[node].items()]

    def count(self, word: str) -> int:
        """Number of pieces; a word that the vocabulary cannot spell is one unknown piece."""
        node = total = 0
        for c in word:
            while c not in self.steps[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.steps[node][c]
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


class PieceCounter:
    """Word and piece counts of whole texts under the vocabulary of a tokenizer file."""

    def __init__(self, path: str):
        self.splitter = WordSplitter(path)
        self.match = LongestMatch({t.removesuffix("</w>") for t in self.splitter.spec["model"]["vocab"]} - {""})
        self.known: dict[str, int] = {}

    def _word(self, word: str) -> int:
        if len(self.known) >= CACHE_WORDS:
            self.known.clear()
        n = 1 if word in self.splitter.special else sum(map(self.match.count, self.splitter.spelled(word)))
        self.known[word] = n
        return n

    def count(self, text: str | None) -> tuple[int, int]:
        n_words = n_pieces = 0
        for part in pieces(text or ""):
            words = self.splitter.words(part)
            n_words += len(words)
            n_pieces += sum([self.known.get(w) or self._word(w) for w in words])
        return n_words, n_pieces


@lru_cache(maxsize=2)
def _counter(name: str) -> PieceCounter:
    return PieceCounter(shared_file(name))


def count_pieces(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``pieces``: n_words and n_pieces of every whole text; a null text has none.

    Word pieces are the vocabulary's entries without their end-of-word marks.
    """
    name = share_file(documents, tokenizer_path)

    @F.pandas_udf("n_words long, n_pieces long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(name)
        for texts in batches:
            yield pd.DataFrame([counter.count(t) for t in texts], columns=["n_words", "n_pieces"])
    return documents.withColumn("pieces", of(documents[text]))
