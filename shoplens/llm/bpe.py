"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton reads tokens.  It starts with one state that allows every symbol,
and each merge ``u v`` is compiled in by a gadget: ``u`` gets a new state that no
longer allows ``v``, and wherever ``u v`` could be read the joined token can be
read instead, leading where ``v`` led.  After the last merge exactly one path
spells every word, and that path is the word's encoding.  Encoding walks the
vocabulary over a word and keeps the one token at each position that the
automaton allows; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pieces import pieces
from shoplens.llm.words import WordSplitter, share_file, shared_file

END = "</w>"
Encoded = tuple[str, str, int] | bytes
#: New words whose encoding a worker keeps; beyond that it forgets those not met since the last time.
CACHE_WORDS = 180_000
#: Places of the table of arcs, a power of two; an arc gives way to the next one that falls on its place.
ARC_BITS = 21
#: Characters of text whose new words are encoded together.
GROUP_CHARS = 1 << 19
#: Bytes of ids that a worker gathers before it returns them.
RETURNED_BYTES = 1 << 20


class MergeAutomaton:
    """States and arcs over numbered tokens, from the merge list in order of priority."""

    def __init__(self, symbols: list[str], merges: list[tuple[str, str]]):
        self.labels = list(symbols)
        number = {t: i for i, t in enumerate(self.labels)}
        self.target = [0] * len(number)  # the state that a token's arcs lead to
        self.made = [-1] * len(number)  # the merge that made a token
        self.left = [-1] * len(number)  # its left part
        # a state allows what the state it was copied from allowed at that merge, but for one token
        self.copied, self.without, self.since = [0], [-1], [-1]
        for rank, pair in enumerate(merges):
            u, v = (number.get(t, -1) for t in pair)
            joined = "".join(pair)
            if u < 0 or v < 0 or joined in number or not self.allows(self.target[u], v):
                continue  # earlier merges leave no place for this one
            number[joined] = len(self.labels)
            self.labels.append(joined)
            self.target.append(self.target[v])
            self.made.append(rank)
            self.left.append(u)
            self.copied.append(self.target[u])
            self.without.append(v)
            self.since.append(rank)
            self.target[u] = len(self.copied) - 1
        self.arc_keys = np.full(1 << ARC_BITS, -1)
        self.arc_allowed = np.zeros(1 << ARC_BITS, bool)

    def allows(self, state: int, token: int) -> bool:
        """Whether ``token`` may be read in ``state``."""
        while state:
            if self.made[token] >= self.since[state]:  # made after the state: allowed where its left part was
                token = self.left[token]
            elif token == self.without[state]:
                return False
            else:
                state = self.copied[state]
        return True

    def allowed(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """:meth:`allows` for many arcs, read from a table that holds those met lately."""
        keys = states << 32 | tokens
        place = self._places(keys)
        found = self.arc_allowed[place]
        missing = np.flatnonzero(self.arc_keys[place] != keys)
        if missing.size:
            new, which = np.unique(keys[missing], return_inverse=True)
            worked_out = np.array([self.allows(k >> 32, k & 0xFFFFFFFF) for k in new.tolist()], bool)
            found[missing] = worked_out[which]
            place = self._places(new)
            self.arc_keys[place], self.arc_allowed[place] = new, worked_out
        return found

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ARC_BITS)).astype(np.int64)


class WordEncoder:
    """Encodes words of a tokenizer file whose words end in ``</w>``.

    A word becomes its ids and its labels, both joined by spaces, and their number;
    with ``ids_only`` it becomes its ids as 32-bit integers in a row, which take a
    fraction of the memory.
    """

    def __init__(self, path: str, ids_only: bool = False):
        self.splitter = WordSplitter(path)
        spec, special = self.splitter.spec, self.splitter.special
        ids = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        made = {u + v for u, v in merges}
        self.automaton = MergeAutomaton([t for t in ids if t not in made], merges)
        self.target = np.array(self.automaton.target)
        self.splitter.spec = {}  # read once; workers keep the tables made from it
        self.ids_only = ids_only
        self.codes = {t: i if ids_only else str(i) for t, i in (ids | special).items()}
        # the vocabulary as a table from (node, character) to node; a line feed, which no word holds, ends a word
        spelled = [t.removesuffix(END) + "\n" * t.endswith(END) for t in self.automaton.labels]
        self.letters = {c: i for i, c in enumerate(sorted(set("".join(spelled))))}
        nodes = {"": 0}
        for token in spelled:
            for i in range(len(token)):
                nodes.setdefault(token[:i + 1], len(nodes))
        # (node, character) as one number, in order, and the node it leads to
        keys = np.array([nodes[p[:-1]] * (len(self.letters) + 1) + self.letters[p[-1]] for p in nodes if p])
        order = np.argsort(keys)
        self.steps, self.reached = keys[order], order + 1
        self.token_at = np.full(len(nodes), -1)
        self.token_at[[nodes[t] for t in spelled]] = np.arange(len(spelled))
        self.letter_codes = np.full(1 << 16, len(self.letters))
        self.letter_codes[[ord(c) for c in self.letters]] = np.arange(len(self.letters))
        # encodings met lately, and those from before, of which only the words met again are kept
        self.known, self.before = self._special_words(), {}

    def _arcs(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and token of every vocabulary entry found anywhere in ``text``, by start."""
        letters = self.letter_codes[np.frombuffer(text.encode("utf-16-le"), "<u2")]
        at, node, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), []
        start = at
        while at.size:
            key = node * (len(self.letters) + 1) + letters[at]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            going = self.steps[place] == key
            start, at, node = start[going], at[going] + 1, self.reached[place[going]]
            token = self.token_at[node]
            full = token >= 0
            found.append((start[full], at[full], token[full]))
            inside = at < len(letters)
            start, at, node = start[inside], at[inside], node[inside]
        start, end, token = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], end[order], token[order]

    def words(self, words: list[str]) -> list[list[str]]:
        """Tokens of every word, shortest words first: the one path of the automaton that spells it.

        All words are walked side by side, one starting position at a time.
        """
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        begin = ends - lengths
        start, end, token = self._arcs("\n".join(words) + "\n")
        first = np.searchsorted(start, np.arange(int(ends[-1]) + 1))
        state = np.full(int(ends[-1]) + 1, -1)
        arc = np.full(int(ends[-1]) + 1, -1)
        state[begin] = 0
        closed = np.zeros(int(ends[-1]) + 1, bool)  # a word's end is where the next begins
        closed[ends] = True
        for offset in range(int(lengths.max())):
            here = (begin + offset)[np.searchsorted(lengths, offset, "right"):]  # words come sorted by length
            here = here[state[here] >= 0]
            n = first[here + 1] - first[here]
            tried = np.repeat(first[here] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            taken = tried[self.automaton.allowed(state[start[tried]], token[tried])]
            inner = taken[~closed[end[taken]]]
            state[end[inner]] = self.target[token[inner]]
            arc[end[taken]] = taken
        paths: list[list[str]] = [[] for _ in words]
        at, word = ends, np.arange(len(words))
        while at.size:
            used = arc[at]
            for w, t in zip(word.tolist(), token[used].tolist()):
                paths[w].append(self.automaton.labels[t])
            at = start[used]
            on = at > begin[word]
            at, word = at[on], word[on]
        return [path[::-1] for path in paths]

    def _special_words(self) -> dict[str, Encoded]:
        return {t: self._encoded_word([t]) for t in self.splitter.special}

    def _encoded_word(self, labels: list[str]) -> Encoded:
        codes = [self.codes[t] for t in labels]
        return array("i", codes).tobytes() if self.ids_only else (" ".join(codes), " ".join(labels), len(labels))

    def learn(self, words: Iterable[str]) -> None:
        """Encode the normalised words that are not known yet."""
        if len(self.known) > CACHE_WORDS:
            self.known, self.before = self._special_words(), self.known
        known, before, new = self.known, self.before, []
        for word in words:
            if word not in known:
                if word in before:
                    known[word] = before[word]
                else:
                    new.append(word)
        spelled = {w: self.splitter.spelled(w) for w in new}
        distinct = sorted({p for found in spelled.values() for p in found}, key=len)
        tokens = dict(zip(distinct, self.words(distinct)))
        for word, found in spelled.items():
            labels = tokens[found[0]] if len(found) == 1 else [t for p in found for t in tokens[p]]
            self.known[word] = self._encoded_word(labels)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, list[Encoded]]]:
        """For every text its number in the list and its encoded words, in parts if it is long."""
        group: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for part in pieces(text, GROUP_CHARS):
                group.append((i, self.splitter.words(part)))
                size += len(part)
                if size >= GROUP_CHARS:
                    yield from self._encoded(group)
                    group, size = [], 0
        yield from self._encoded(group)

    def _encoded(self, group: list[tuple[int, list[str]]]) -> Iterator[tuple[int, list[Encoded]]]:
        self.learn(set().union(*(words for _, words in group)))
        for i, words in group:
            yield i, list(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(name: str, ids_only: bool = False) -> WordEncoder:
    return WordEncoder(shared_file(name), ids_only)


def digests(encoder: WordEncoder, texts: list[str]) -> pd.DataFrame:
    """Number of tokens, SHA-256 of the ids and SHA-256 of the decoded text of every text."""
    totals = [0] * len(texts)
    ids, decoded = ([hashlib.sha256() for _ in texts] for _ in range(2))
    for i, found in encoder.encode(texts):
        if found:
            gap = " " if totals[i] else ""
            ids[i].update((gap + " ".join([x[0] for x in found])).encode())
            decoded[i].update((gap + " ".join([x[1] for x in found])).encode())
            totals[i] += sum([x[2] for x in found])
    return pd.DataFrame({"n_tokens": pd.Series(totals, dtype="int64"), "ids_sha256": [h.hexdigest() for h in ids],
                         "decoded_sha256": [h.hexdigest() for h in decoded]})


def id_lists(encoder: WordEncoder, texts: Iterable[str | None]) -> Iterator[pa.Array]:
    """Ids of every text, in order, a few texts at a time, so that memory does not grow with their number."""
    held: list[bytes] = []
    size = 0
    for _, parts in groupby(encoder.encode(t or "" for t in texts), lambda part: part[0]):
        held.append(b"".join([b"".join(words) for _, words in parts]))
        size += len(held[-1])
        if size >= RETURNED_BYTES:
            yield _as_lists(held)
            held, size = [], 0
    if held:
        yield _as_lists(held)


def _as_lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every document; a null text has none."""
    name = share_file(documents, tokenizer_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(name, ids_only=True)
        for texts in batches:
            yield from id_lists(encoder, (t.as_py() for t in texts))
    return documents.withColumn("token_ids", ids(documents[text]))


def encoding_digests(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``encoding``: n_tokens, ids_sha256 and decoded_sha256 of every whole text.

    The digests prove a round trip without storing it: ids in decimal and the
    decoded labels, both joined by one space.  A null text counts as empty.
    """
    name = share_file(documents, tokenizer_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name)
        for texts in batches:
            yield digests(encoder, [t or "" for t in texts])
    return documents.withColumn("encoding", of(documents[text]))
