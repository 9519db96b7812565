"""A plain-Python statement of the search semantics, used as the brute-force check of the Spark jobs."""

from __future__ import annotations

import math
import re

import regex

from shoplens.functions.stemmers import stem_token

NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&nbsp;": " ",
         "&ndash;": "–", "&mdash;": "—"}
ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z]+);")


def _entity(m):
    e = m.group(0)
    if e.startswith("&#"):
        code = int(e[3:-1], 16) if e[2] in "xX" else int(e[2:-1])
        if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF:
            return chr(code)
        return e
    return NAMED.get(e, e)


def strip(text):
    if text is None:
        return None
    t = re.sub(r"<!--.*?-->", " ", text, flags=re.S)
    t = re.sub(r"<(script|style)\b[^>]*>.*?</\1\s*>", " ", t, flags=re.S | re.I)
    t = re.sub(r"<[A-Za-z/!?][^>]*>", " ", t)
    t = ENTITY.sub(_entity, t)
    return re.sub(r"\s+", " ", t).strip(" ")


def tokens(text):
    """(pos, token) of kept tokens."""
    out = []
    for i, tok in enumerate(regex.findall(r"[\p{L}\p{N}_]+", text or "")):
        tok = tok.lower()
        if len(tok) >= 2:
            out.append((i + 1, tok))
    return out


def fields(doc):
    f = {"title": doc["title"]}
    if doc["description"] is not None:
        f["description"] = strip(doc["description"])
    return f


def postings(docs):
    """{(term, id, field): [positions]}"""
    out = {}
    for d in docs:
        for name, text in fields(d).items():
            for pos, tok in tokens(text):
                out.setdefault((stem_token(tok), d["id"], name), []).append(pos)
    return out


def query(text):
    return [(p, t, stem_token(t)) for p, t in tokens(text)]


def terms_of(text):
    seen = []
    for _, _, s in query(text):
        if s not in seen:
            seen.append(s)
    return seen


def match_all(docs, text, field=None):
    post = postings(docs)
    terms = terms_of(text)
    if not terms:
        return set()
    have = {}
    for (term, i, f) in post:
        if term in terms and (field is None or f == field):
            have.setdefault(i, set()).add(term)
    return {i for i, s in have.items() if len(s) == len(terms)}


def match_phrase(docs, text):
    q = query(text)
    base = q[0][0]
    post = postings(docs)
    out = set()
    for d in docs:
        for f in fields(d):
            starts = None
            for p, _, s in q:
                here = {pos - (p - base) for pos in post.get((s, d["id"], f), [])}
                starts = here if starts is None else starts & here
            if starts:
                out.add(d["id"])
    return out


def match_near(docs, text, distance):
    terms = terms_of(text)
    k = len(terms)
    post = postings(docs)
    out = set()
    for d in docs:
        for f in fields(d):
            occ = [(pos, t) for t in terms for pos in post.get((t, d["id"], f), [])]
            for a, _ in occ:
                inside = {t for pos, t in occ if a <= pos < a + distance + k - 1}
                if len(inside) == k:
                    out.add(d["id"])
    return out


class Index:
    """Postings, lengths and counts of a catalogue, to weigh many queries."""

    def __init__(self, docs):
        self.by_term = {}
        for (term, i, field), places in postings(docs).items():
            self.by_term.setdefault(term, {}).setdefault(i, {})[field] = places
        self.lengths = {d["id"]: sum(len(tokens(t)) for t in fields(d).values()) for d in docs}

    def weights(self, terms, field=None):
        """{id: weight} of the documents that hold every term, in ``field`` if it is given."""
        n_docs = len(self.lengths)
        mean = sum(self.lengths.values()) / n_docs
        held = [{i for i, found in self.by_term.get(t, {}).items() if field is None or field in found} for t in terms]
        out = {}
        for i in set.intersection(*held) if held else ():
            places = [self.by_term[t][i] for t in terms]
            runs = 0
            for f in ("title", "description"):
                best = 0
                for start in range(len(terms)):
                    for pos in places[start].get(f, []):
                        r = 1
                        while start + r < len(terms) and pos + r in places[start + r].get(f, []):
                            r += 1
                        best = max(best, r)
                runs += best
            s = 0.0
            for t, found in zip(terms, places):
                tf, df = sum(map(len, found.values())), len(self.by_term[t])
                idf = math.log(1 + (n_docs - df + 0.5) / (df + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (1 - 0.75 + 0.75 * self.lengths[i] / mean))
            out[i] = 1000 * runs + math.floor(999 * s / (1 + s))
        return out


def weights(docs, text):
    return Index(docs).weights(terms_of(text))
