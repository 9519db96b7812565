"""Many searches answered over the postings of one part of the documents.

Documents are numbered in the order of their ids, so a term's documents are a
sorted array of numbers, and holding several terms is an intersection of arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BM25_K1 = 1.2
BM25_B = 0.75
#: Matches returned together, about.
BATCH_MATCHES = 500_000
NONE = np.empty(0, np.int64)


def _places(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every wanted value would be in the sorted ``values``, and whether it is there."""
    if not values.size:
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return place, values[place] == wanted


class Part:
    """Postings of a part of the documents, of the terms that its searches ask for."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(list(batches))
        asked = table.filter(pc.is_valid(table["terms"]))
        self.searches = asked["search"].combine_chunks()
        self.asked = asked.select([c for c in ("within", "terms", "idf", "mean_length") if c in asked.column_names])
        rows = table.filter(pc.is_valid(table["term"]))
        documents = rows["document"].combine_chunks()
        _, first, number = np.unique(documents.field(0).to_numpy(zero_copy_only=False), return_index=True, return_inverse=True)
        self.documents, self.size = documents.take(pa.array(first)), len(first)
        scored = "tf" in rows.column_names
        if scored:
            self.length = np.bincount(number, rows["tf"].to_numpy(), self.size)  # every kept word is in one posting
        terms = pc.unique(asked["terms"].combine_chunks().flatten())
        term = pc.index_in(rows["term"], value_set=terms)
        wanted = pc.is_valid(term)
        rows, number = rows.filter(wanted), number[wanted.to_numpy()]
        self.terms = {t: i for i, t in enumerate(terms.to_pylist())}
        self.fields = pc.unique(rows["field"]).to_pylist()
        group = term.drop_null().to_numpy().astype(np.int64) * len(self.fields)
        if self.fields:
            group += pc.index_in(rows["field"], value_set=pa.array(self.fields)).to_numpy()
        order = np.argsort(group * self.size + number)
        self.number = number[order]
        self.bounds = np.searchsorted(group[order], np.arange(len(self.terms) * len(self.fields) + 1))
        self.held: dict[tuple[str, str | None], np.ndarray] = {}
        if scored:
            self.tf = rows["tf"].to_numpy()[order]
            positions = rows["positions"].combine_chunks().take(pa.array(order))
            counts = pc.list_value_length(positions).to_numpy()
            # a word's place in the part: its document, then its position
            self.places = np.repeat(self.number << 32, counts) + positions.flatten().to_numpy()
            self.ends = np.concatenate([[0], np.cumsum(counts)])

    def _slice(self, term: str, field: int) -> slice:
        group = self.terms[term] * len(self.fields) + field
        return slice(self.bounds[group], self.bounds[group + 1])

    def holding(self, term: str, within: str | None) -> np.ndarray:
        """Numbers of the documents that hold a term in the given field, or in any."""
        if (term, within) not in self.held:
            found = [self.number[self._slice(term, i)] for i, f in enumerate(self.fields) if within in (None, f)]
            self.held[term, within] = np.unique(np.concatenate([NONE, *found]))
        return self.held[term, within]

    def matches(self, terms: list[str], within: str | None) -> np.ndarray:
        """Numbers of the documents that hold every term."""
        found, *others = sorted((self.holding(t, within) for t in terms), key=len)
        for other in others:
            found = found[_places(other, found)[1]]
        return found

    def weights(self, terms: list[str], idf: list[float], mean_length: float, found: np.ndarray) -> np.ndarray:
        """Weights of matching documents, as ``weighted_matches`` defines them."""
        norm = BM25_K1 * (1 - BM25_B + BM25_B * self.length[found] / mean_length)
        score = np.zeros(len(found))
        runs = np.zeros(len(found), np.int64)
        for term, rarity in zip(terms, idf):
            tf = np.zeros(len(found), np.int64)
            for i in range(len(self.fields)):
                part = self._slice(term, i)
                place, held = _places(self.number[part], found)
                tf[held] += self.tf[part][place[held]]
            score += rarity * tf * (BM25_K1 + 1) / (tf + norm)
        matching = np.zeros(self.size, bool)
        matching[found] = True
        for i in range(len(self.fields)):
            longest = np.zeros(self.size, np.int64)
            before, reached = NONE, NONE
            for term in terms:
                part = self._slice(term, i)
                at = self.places[self.ends[part.start]:self.ends[part.stop]]
                at = at[matching[at >> 32]]
                place, follows = _places(before, at - 1)
                run = np.ones(len(at), np.int64)
                run[follows] += reached[place[follows]]
                np.maximum.at(longest, at >> 32, run)
                before, reached = at, run
            runs += longest[found]
        return runs * 1000 + np.floor(999 * score / (1 + score)).astype(np.int64)


def all_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every search that matches documents, the list of them."""
    part = Part(batches)
    searches, found, size = [], [], 0

    def batch() -> pa.RecordBatch:
        ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        documents = part.documents.take(pa.array(np.concatenate([NONE, *found])))
        return pa.RecordBatch.from_arrays([part.searches.take(pa.array(searches, pa.int64())),
                                           pa.ListArray.from_arrays(pa.array(ends), documents)], ["search", "documents"])

    for i, search in enumerate(part.asked.to_pylist()):
        matching = part.matches(search["terms"], search["within"])
        if matching.size:
            searches.append(i)
            found.append(matching)
            size += len(matching)
        if size >= BATCH_MATCHES:
            yield batch()
            searches, found, size = [], [], 0
    yield batch()


def best_matches(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every search its ``k`` matching documents of greatest weight, ties by lower id."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = Part(batches)
        searches, found, weights = [NONE], [NONE], [NONE]
        known: dict[tuple[str | None, tuple[str, ...]], tuple[np.ndarray, np.ndarray]] = {}
        for i, search in enumerate(part.asked.to_pylist()):
            key = search["within"], tuple(search["terms"])
            if key not in known:
                matching = part.matches(search["terms"], search["within"])
                weight = part.weights(search["terms"], search["idf"], search["mean_length"], matching) if matching.size else NONE
                if len(weight) > k:
                    likely = weight >= np.partition(weight, -k)[-k]
                    matching, weight = matching[likely], weight[likely]
                first = np.argsort(-weight, kind="stable")[:k]
                known[key] = matching[first], weight[first]
            matching, weight = known[key]
            searches.append(np.full(len(matching), i))
            found.append(matching)
            weights.append(weight)
        yield pa.RecordBatch.from_arrays([part.searches.take(pa.array(np.concatenate(searches))),
                                          part.documents.take(pa.array(np.concatenate(found))),
                                          pa.array(np.concatenate(weights))], ["search", "document", "weight"])
    return best
