"""Stretches of a text in which a sequence of words repeats itself, found with a dictionary of basic factors.

The dictionary names every sequence of 1, 2, 4, 8, ... words that occurs twice or
more, so two sequences are compared by their names.  A run with period q repeats
sequences of that power of two that is at most q and over q / 2, at distance q.
Occurrences of one sequence that follow each other within half its length form an
arithmetic progression, so it is enough to compare progressions that are near each
other: from every occurrence to the start of a next progression, and from end to end.
These distances are the proposed periods; each is extended to both sides as far as
the words repeat, and of equal stretches the smallest period stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run, in words.
LEAST_WORDS = 12
#: Words of texts that are searched together.
GROUP_WORDS = 1 << 17


def factor_names(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every power of two (length, names, places): names of the sequences that start at each word.

    ``places`` are the starts of repeated sequences, by name and then by place; every
    other start has a negative name of its own.  Negative ``words`` equal nothing.
    """
    length, places = 1, np.flatnonzero(words >= 0)
    keys = words[places]
    while places.size:
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        first = np.append(True, keys[1:] != keys[:-1])
        repeated = ~(first & np.append(first[1:], True))
        places = places[repeated]
        if not places.size:
            return
        names = -1 - np.arange(len(words))
        names[places] = np.cumsum(first[repeated])
        yield length, names, places
        places = np.sort(places)
        places = places[names[np.minimum(places + length, len(words) - 1)] >= 0]
        keys = names[places] * (len(words) + 1) + names[places + length]
        length *= 2


def proposed_periods(length: int, names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from ``length`` to twice that, at which a sequence of ``length`` words comes again."""
    name = names[places]
    first = np.append(True, (name[1:] != name[:-1]) | (2 * np.diff(places) > length))
    progression = np.cumsum(first) - 1
    starts, ends, name = places[first], places[np.append(first[1:], True)], name[first]
    found = []
    for ahead in (1, 2, 3):  # progressions are over half a length apart, so at most three lie within reach
        following = np.flatnonzero(name[ahead:] == name[:-ahead])
        found.append((ends[following], ends[following + ahead]))
        other = np.full(len(name), -1)
        other[following] = starts[following + ahead]
        found.append((places, other[progression]))
    place, again = (np.concatenate(x) for x in zip(*found))
    near = (again - place >= length) & (again - place < 2 * length)
    place, period = place[near], (again - place)[near]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    new = np.append(True, (period[1:] != period[:-1]) | (np.diff(place) > length))[:len(place)]
    return place[new], period[new]  # neighbours with one period lie in one run


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period.

    ``words`` holds a number for every word and ends with a negative one; others may part texts.
    """
    levels, found = [], [(np.empty(0, np.int64),) * 2]
    for length, names, places in factor_names(words):
        levels.append((length, names))
        found.append(proposed_periods(length, names, places))
    place, period = (np.concatenate(x) for x in zip(*found))
    start, end = place.copy(), place.copy()
    for length, names in reversed(levels):  # the longest equal sequences first
        end += length * (names[end] == names[end + period])
        before = np.maximum(start - length, 0)
        start -= length * ((start >= length) & (names[before] == names[before + period]))
    end += period
    runs = np.stack([start, end, period], axis=1)[end - start >= np.maximum(least_words, 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by one space, with only the first period of every run."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, end, period in runs.tolist():
            kept[start + period:end] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def search_texts(texts: list[bytes | None], least_words: int = LEAST_WORDS) -> Iterator[tuple[list[tuple], bytes]]:
    """Runs (start, length, period) and the collapsed text of every text."""
    group: list[list[bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        group.append((text or b"").split())
        size += len(group[-1]) + 1
        if size < GROUP_WORDS and i + 1 < len(texts):
            continue
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        ends = np.cumsum([len(words) + 1 for words in group])
        coded = np.full(size, -1)
        for words, end in zip(group, ends.tolist()):
            coded[end - 1 - len(words):end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        runs = find_runs(coded, least_words)
        cuts = np.searchsorted(runs[:, 0], ends)
        for words, end, low, high in zip(group, ends.tolist(), [0, *cuts[:-1].tolist()], cuts.tolist()):
            own = runs[low:high] - [end - 1 - len(words), end - 1 - len(words), 0]
            yield [(a, b - a, q) for a, b, q in own.tolist()], collapse(words, own)
        group, size = [], 0


def repeated_runs(documents: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document; columns of these names are replaced.

    A run is a stretch of at least ``least_words`` words, and of two periods, that
    repeats a sequence of ``period`` words and cannot be made longer on either side;
    its last repetition may be cut short.  ``runs`` lists them as (start, length,
    period), counted in words from 0, by start and period.  ``collapsed`` is the text
    with white space between words made one space and without the words that a run
    repeats.  A null or blank text has no runs and an empty ``collapsed``.  Memory grows
    with the words of the longest text.
    """
    @F.pandas_udf("runs array<struct<start long, length long, period long>>, collapsed binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(search_texts(texts.tolist(), least_words)), columns=["runs", "collapsed"])
    found = documents.select("*", of(documents[text].cast("binary")).alias("\0runs"))
    result = F.col("\0runs")
    return found.withColumns({"runs": result["runs"], "collapsed": result["collapsed"].cast("string")}).drop("\0runs")
