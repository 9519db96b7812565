"""Licence notices in texts: exact phrases and short notices with a few letters changed.

A notice with at most ``MAX_EDITS`` edits keeps one of ``MAX_EDITS + 1`` equal
parts unchanged.  Those parts are searched as plain strings; only around a hit is
the whole notice matched with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pieces import plain_words

#: Phrases whose words must stand side by side, and the licence each names.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences of common licences, in lower-case words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under the creative commons attribution": "cc",
    "licensed under cc by": "cc",
}
#: Words that tell one licence from another: these must stand in a notice unchanged.
NAMES = {"mit", "apache", "gnu", "general", "mozilla", "creative", "commons", "cc", "by"}
MAX_EDITS = 3
#: A notice may have one edit for so many characters, up to MAX_EDITS.
CHARS_PER_EDIT = 10


class Notice:
    """One notice with its exact parts and its pattern with bounded errors."""

    def __init__(self, text: str, label: str):
        self.label, self.size = label, len(text)
        self.names = {word.encode() for word in text.split() if word in NAMES}
        self.edits = min(MAX_EDITS, len(text) // CHARS_PER_EDIT)
        cuts = [len(text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.parts = [(a, text[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(text, literal_spaces=True).encode(), self.edits))

    def find(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and number of edits of every place in lower-cased, space-joined words."""
        seen = set()
        for offset, part in self.parts:
            at = words.find(part)
            while at >= 0:
                start = max(0, at - offset - self.edits)
                found = self.pattern.search(words, start, at - offset + self.size + self.edits)
                if found and found.span() not in seen:
                    seen.add(found.span())
                    yield *found.span(), sum(found.fuzzy_counts)
                at = words.find(part, at + 1)


def scan_text(text: str | None, notices: list[Notice]) -> tuple:
    """Counts, labels, score and notice spans of one text; see :func:`scan`."""
    words = plain_words(text)
    joined = b" ".join(words)
    padded = b" " + joined + b" "
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)  # where the word after each begins
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at = padded.find(wanted)
        while at >= 0:
            starts.append(int(np.searchsorted(ends, at, "right")))
            base.add(label)
            at = padded.find(wanted, at + 1)
    labels, score, spans = set(base), float(bool(base)), []
    for notice in notices:
        for start, end, edits in notice.find(joined):
            first, last = np.searchsorted(ends, [start + (joined[start:start + 1] == b" "), max(start, end - 1)], "right").tolist()
            if notice.names <= set(words[first:last + 1]):
                labels.add(notice.label)
                score = max(score, 1 - edits / notice.size)
                spans.append((notice.label, first, last, edits))
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, sorted(spans))


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "spans array<struct<label string, first_word long, last_word long, edits int>>")


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``notices`` to every document.

    ``n_base`` places hold a phrase, the first and last at words ``first_word``
    and ``last_word`` (null without any); ``base_labels`` and ``labels`` name the
    licences of the phrases and of all notices; ``score`` is 1 for an exact
    phrase, less by the share of edited letters for a notice, and 0 for none;
    ``spans`` lists the notices by word.  A null text counts as empty.
    """
    columns = [field.split(" ")[0] for field in RESULT.split(", ")[:7]] + ["spans"]

    @F.pandas_udf(RESULT)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        notices = [Notice(*item) for item in NOTICES.items()]
        for texts in batches:
            found = pd.DataFrame([scan_text(t, notices) for t in texts], columns=columns)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})
    return documents.withColumn("notices", of(documents[text]))
