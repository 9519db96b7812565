"""Word stemmers: Porter's original algorithm (1980) for English, Snowball for Russian.

These are plain per-word Python functions.  Spark applies them only to the
distinct vocabulary of a corpus (see :mod:`shoplens.operators.search`), in an
Arrow-batched pandas UDF, and joins the stems back, so the Python work grows
with the vocabulary, not with the number of word occurrences.

References: M. F. Porter, "An algorithm for suffix stripping", Program 14(3),
1980; the Russian stemming algorithm published with the Snowball project.
"""

from __future__ import annotations

import re

# ---------------------------------------------------------------- Porter (1980)

_VOWELS = "aeiou"


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        cons = _is_consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    """Ends consonant-vowel-consonant, the last consonant not w, x or y."""
    n = len(word)
    return (n >= 3 and _is_consonant(word, n - 3) and not _is_consonant(word, n - 2)
            and _is_consonant(word, n - 1) and word[-1] not in "wxy")


def _replace_first(word: str, rules: list[tuple[str, str]], min_m: int) -> str:
    """Apply the first rule whose suffix matches, if the stem's measure exceeds ``min_m``."""
    for suffix, repl in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if _measure(stem) > min_m else word
    return word


# Step 2 and step 3 suffix rules of the 1980 paper, as listed there.
_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
          ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
          ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
          ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
          ("ness", "")]
# Step 4 suffixes removed when m > 1 ('ion' also needs a preceding s or t).
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
          "ism", "ate", "iti", "ous", "ive", "ize"]


def _longest_first(rules):
    return sorted(rules, key=lambda r: -len(r[0] if isinstance(r, tuple) else r))


_STEP2_ORDER = _longest_first(_STEP2)
_STEP3_ORDER = _longest_first(_STEP3)
_STEP4_ORDER = _longest_first(_STEP4)


def porter_stem(word: str) -> str:
    """Stem a lower-case English word with the original Porter algorithm."""
    w = word
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        cut = None
        if w.endswith("ed") and _has_vowel(w[:-2]):
            cut = w[:-2]
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            cut = w[:-3]
        if cut is not None:
            w = cut
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double_consonant(w) and w[-1] not in "lsz":
                w = w[:-1]
            elif _measure(w) == 1 and _cvc(w):
                w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace_first(w, _STEP2_ORDER, 0)
    w = _replace_first(w, _STEP3_ORDER, 0)
    # Step 4
    for suffix in _STEP4_ORDER:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
                w = stem
            break
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


# ---------------------------------------------------------------- Snowball Russian

_RU_VOWELS = "аеиоуыэюя"

# Ending groups of the Snowball Russian stemmer.  Endings in the "after а/я"
# lists only count when the letter before them is а or я.
_PERFECTIVE_AFTER_A = ["в", "вши", "вшись"]
_PERFECTIVE = ["ив", "ивши", "ившись", "ыв", "ывши", "ывшись"]
_ADJECTIVE = ["ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его",
              "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею"]
_PARTICIPLE_AFTER_A = ["ем", "нн", "вш", "ющ", "щ"]
_PARTICIPLE = ["ивш", "ывш", "ующ"]
_REFLEXIVE = ["ся", "сь"]
_VERB_AFTER_A = ["ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть",
                 "ешь", "нно"]
_VERB = ["ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
         "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю"]
_NOUN = ["а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й",
         "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия",
         "ья", "я"]
_SUPERLATIVE = ["ейш", "ейше"]
_DERIVATIONAL = ["ост", "ость"]


def _ru_regions(word: str) -> tuple[int, int]:
    """Start of RV (after the first vowel) and of R2 (R1 taken twice)."""
    n = len(word)

    def gopast(pos: int, vowel: bool) -> int | None:
        while pos < n:
            if (word[pos] in _RU_VOWELS) == vowel:
                return pos + 1
            pos += 1
        return None

    rv = gopast(0, True)
    if rv is None:
        return n, n
    r1 = gopast(rv, False)
    nxt = gopast(r1, True) if r1 is not None else None
    r2 = gopast(nxt, False) if nxt is not None else None
    return rv, (r2 if r2 is not None else n)


def _among(word: str, start: int, plain: list[str], after_a: list[str] | None = None) -> str | None:
    """Remove the longest ending of the groups lying in word[start:], or None when none applies.

    As in Snowball, only the longest matching ending is considered; if it
    needs a preceding а/я that is absent, nothing is removed.
    """
    best = None
    for group, needs_a in ((plain, False), (after_a or [], True)):
        for e in group:
            if word.endswith(e) and len(word) - len(e) >= start:
                if best is None or len(e) > len(best[0]):
                    best = (e, needs_a)
    if best is None:
        return None
    ending, needs_a = best
    cut = len(word) - len(ending)
    if needs_a:
        if cut - 1 < start or word[cut - 1] not in "ая":
            return None
    return word[:cut]


def russian_stem(word: str) -> str:
    """Stem a lower-case Russian word with the Snowball Russian algorithm."""
    w = word.replace("ё", "е")
    rv, r2 = _ru_regions(w)
    # Step 1
    out = _among(w, rv, _PERFECTIVE, _PERFECTIVE_AFTER_A)
    if out is not None:
        w = out
    else:
        refl = _among(w, rv, _REFLEXIVE)
        if refl is not None:
            w = refl
        adj = _among(w, rv, _ADJECTIVE)
        if adj is not None:
            w = adj
            part = _among(w, rv, _PARTICIPLE, _PARTICIPLE_AFTER_A)
            if part is not None:
                w = part
        else:
            verb = _among(w, rv, _VERB, _VERB_AFTER_A)
            if verb is not None:
                w = verb
            else:
                noun = _among(w, rv, _NOUN)
                if noun is not None:
                    w = noun
    # Step 2
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # Step 3
    der = _among(w, max(r2, rv), _DERIVATIONAL)
    if der is not None:
        w = der
    # Step 4
    sup = _among(w, rv, _SUPERLATIVE)
    if sup is not None:
        w = sup
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    elif w.endswith("нн") and len(w) - 2 >= rv:
        w = w[:-1]
    elif w.endswith("ь") and len(w) - 1 >= rv:
        w = w[:-1]
    return w


_LATIN = re.compile(r"^[a-z]+$")
_CYRILLIC = re.compile(r"^[а-яё]+$")


def stem_series(tokens):
    """Stem a pandas Series of tokens (the body of the vocabulary UDF)."""
    return tokens.map(stem_token)


def stem_token(token: str) -> str:
    """Porter for Latin-letter tokens, Snowball Russian for Cyrillic ones, else the token itself."""
    if _LATIN.match(token):
        return porter_stem(token)
    if _CYRILLIC.match(token):
        return russian_stem(token)
    return token
