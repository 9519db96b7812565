"""Cutting texts into words, and long texts into parts that are worked on one after the other."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: White space as Unicode defines it (str.split would also cut at the separators U+001C to U+001F).
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Parts of about ``size`` characters that together are the text; cuts fall on white space."""
    start = 0
    while len(text) - start > size:
        cut = SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


#: Digits, letters and bytes of other alphabets make words; A-Z is lower-cased and the rest separates.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words in UTF-8 of a text, lower-cased in ASCII; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
