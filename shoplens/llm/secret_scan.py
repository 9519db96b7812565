"""Secrets in texts: known forms by pattern, others by how random their characters look.

Two character-level Markov models, one of random strings and one of ordinary
identifiers, are compared: a long token is a secret when the random model makes
it likelier by ``LEAST_RATIO`` per character.  In other long tokens, such as a URL or
an assignment, every run of pieces between '=', '/', '_' and '-' that looks random is
one, so that ordinary words beside a secret do not hide it.  Everything is built from
Spark's own functions.  A text that holds no match costs one pass of each pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import bind

#: Kinds in the order in which spans with one start are listed.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
#: Shortest value of an assignment that counts.
LEAST_VALUE = 6
RANDOM = "random"
#: Tokens long enough to be judged by the Markov models.
LEAST_TOKEN = 20
TOKEN = rf"([A-Za-z0-9+/_=-]{{{LEAST_TOKEN},}})"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Mean log-likelihood ratio per character pair from which a token is a secret.
LEAST_RATIO = 0.5
#: Pieces of a token: what the joining characters separate, and these themselves.
PIECE = r"([^=/_-]+|[=/_-]+)"
#: Log-likelihood ratio, beyond ``LEAST_RATIO`` per character pair, that ends a run of pieces when lost again.
CLEAR_EVIDENCE = 10.0
#: Shortest run of pieces that counts with clear evidence; it may have lost a short piece at its end.  Others need ``LEAST_TOKEN``.
LEAST_RUN = 16
#: Labelled samples that training reads, about.
TRAINING_ROWS = 5_000
MASK = "[secret]"
#: Characters of a text that are searched together, and the rest of their last line.
PART_CHARS = 8_000



def _pairs(token: Column) -> Column:
    """Neighbouring characters as cells of a square table over the alphabet."""
    places = F.transform(F.split(token, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c) - 1)
    known = F.filter(places, lambda p: p >= 0)
    size = len(ALPHABET)
    return bind(known, lambda k: F.when(F.size(k) < 2, F.array().cast("array<int>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(k) - 1), lambda i: k[i - 1] * size + k[i])))


def labelled_samples(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Rows (token, random): digests of ids in common notations, and identifiers joined from the texts' words.

    The words come from places all over a text, chosen by hash.
    """
    n = max(1, documents.count())
    rows = documents.filter(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < max(1, max_rows * 1_000_000 // n))
    digest = F.sha2(F.col(doc_id).cast("string"), 256)
    every = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([A-Za-z]{2,})"), F.lit(1))
    place = lambda words, k: F.pmod(F.xxhash64(doc_id, k), F.greatest(F.size(words), F.lit(1))).cast("int")
    rows = rows.withColumn("__words", bind(every, lambda words: F.transform(
        F.sequence(F.lit(1), F.lit(24)), lambda k: F.get(words, place(words, k)))))
    words = F.col("__words")
    several = lambda glue, start: F.array_join(F.slice(words, start, 6), glue)
    made_up = F.array(F.base64(F.unhex(digest)), F.upper(F.substring(digest, 1, 32)), digest)
    return rows.select(F.explode(made_up).alias("token"), F.lit(True).alias("random")).union(rows.select(
        F.explode(F.array(several("_", 1), several("-", 7), several("", 13), several("/", 19))), F.lit(False)))


def train(documents: DataFrame, samples: DataFrame | None = None) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every character after every other.

    ``samples`` has columns token and random; without it they are taken from the
    documents.  The result has one number per pair of characters.
    """
    samples = labelled_samples(documents) if samples is None else samples
    counts = samples.filter(F.length("token") > 1).select("random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy(
        "pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary"))
    size = len(ALPHABET)
    row = F.floor(F.col("pair") / size)
    rows = counts.groupBy(row.alias("row")).agg(F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))
    ratio = F.log((F.col("random") + 0.5) / (F.col("all_random") + 0.5 * size)) - F.log(
        (F.col("ordinary") + 0.5) / (F.col("all_ordinary") + 0.5 * size))
    table = [0.0] * (size * size)
    for r in counts.withColumn("row", row).join(rows, "row").select("pair", ratio.alias("ratio")).collect():
        table[r.pair] = round(r.ratio, 3)
    return table


def evidence(token: Column, table: list[float]) -> Column:
    """Log-likelihood ratio of a token, random over ordinary."""
    ratios = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def randomness(token: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of a token."""
    return evidence(token, table) / F.greatest(F.length(token) - 1, F.lit(1))


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Struct (start, rank, end, kind, value) of every match: what lies between matches gives their places."""
    rank = [*PATTERNS, RANDOM].index(kind)
    between = F.split(text, pattern, -1)
    matches = F.arrays_zip(F.transform(between, F.length).alias("gap"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))
    empty = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string, value: string>>)")

    def add(done: Column, m: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + m["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (
            start + F.coalesce(F.length(m["match"]), F.lit(0))).alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))))
    found = F.filter(F.aggregate(matches, empty, add), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _touches(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (start < s["end"]))


def _random_runs(token: Column, known: Column, table: list[float]) -> Column:
    """Spans of the runs of pieces of a token that look random; a piece that touches a ``known`` span ends a run.

    A run grows while its evidence is positive and near its best, and reaches up to the piece where it was best.
    """
    scored = F.transform(F.regexp_extract_all(token["value"], F.lit(PIECE), F.lit(1)), lambda piece: F.struct(
        F.length(piece).alias("length"), (evidence(piece, table) - (F.length(piece) - 1) * LEAST_RATIO).alias("score")))
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def state(at: Column, start: Column, end: Column, total: Column, best: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), start.alias("start"), end.alias("end"), total.alias("total"),
                        best.alias("best"), found.alias("found"))

    def closed(run: Column) -> Column:
        least = F.when(run["best"] >= CLEAR_EVIDENCE, LEAST_RUN).otherwise(LEAST_TOKEN)
        return F.concat(run["found"], F.when(run["end"] - run["start"] >= least, F.array(
            F.struct(run["start"], run["end"]))).otherwise(none))

    def add(run: Column, piece: Column) -> Column:
        at, total = run["at"] + piece["length"], run["total"] + piece["score"]
        over = (total <= 0) | (total < run["best"] - CLEAR_EVIDENCE) | _touches(known, run["at"], at)
        return F.when(over, state(at, at, at, F.lit(0.0), F.lit(0.0), closed(run))).otherwise(
            state(at, run["start"], F.when(total > run["best"], at).otherwise(run["end"]), total,
                  F.greatest(total, run["best"]), run["found"]))
    first = token["start"]
    runs = F.aggregate(scored, state(first, first, first, F.lit(0.0), F.lit(0.0), none), add, closed)
    spans = F.transform(runs, lambda r: F.struct(
        r["start"].alias("start"), token["rank"].alias("rank"), r["end"].alias("end"), token["kind"].alias("kind"),
        F.substring(token["value"], r["start"] - first + 1, r["end"] - r["start"]).alias("value")))
    return F.filter(spans, lambda s: s["value"].rlike("[A-Za-z]"))


def _parts(text: Column) -> Column:
    """Structs (start, text): a text in whole lines of about ``PART_CHARS`` together; no secret spans two lines.

    What is done for every pair of spans, or copied for each, then has a bound.
    """
    texts = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PART_CHARS}}}[^\n]*\n?"), F.lit(0))
    nothing = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<int>)").alias("starts"))
    starts = F.aggregate(F.transform(texts, F.length), nothing, lambda done, length: F.struct(
        (done["end"] + length).alias("end"), F.array_append(done["starts"], done["end"]).alias("starts")), lambda done: done["starts"])
    return F.arrays_zip(starts.alias("start"), texts.alias("text"))


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (
        s["end"] + by).alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))


def _secrets(text: Column, table: list[float]) -> Column:
    """Spans of all secrets in one part of a text."""
    known = F.filter(F.concat(*(_spans(text, kind, pattern) for kind, pattern in PATTERNS.items())),
                     lambda s: (s["kind"] != "assign") | (F.length(s["value"]) >= LEAST_VALUE))
    tokens = F.filter(_spans(text, RANDOM, TOKEN), lambda t: t["value"].rlike("[A-Za-z]"))

    def judged(known: Column) -> Column:
        whole_token = lambda t: ~_touches(known, t["start"], t["end"]) & (randomness(t["value"], table) >= LEAST_RATIO)
        return F.concat(known, F.flatten(F.transform(tokens, lambda t: F.when(
            whole_token(t), F.array(t)).otherwise(_random_runs(t, known, table)))))
    return bind(known, judged)


def find_secrets(documents: DataFrame, table: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``: spans (start, rank, end, kind, value) by start, in characters, end exclusive.

    Tokens, or runs of their pieces, found by the Markov models alone have kind
    ``random``; those that touch a span of a known form are left out.  A null text
    has no secrets.
    """
    parts = _parts(F.coalesce(documents[text], F.lit("")))
    found = F.flatten(F.transform(parts, lambda part: _moved(_secrets(part["text"], table), part["start"])))
    return documents.withColumn("secrets", F.sort_array(found))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of column ``secrets`` in the text by a mark; spans that overlap get one."""
    def masked(part: Column) -> Column:
        start, whole = part["start"], part["text"]
        nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

        def copy(done: Column, span: Column) -> Column:
            gap = F.substring(whole, done["at"] + 1, F.greatest(span["start"] - start - done["at"], F.lit(0)))
            mark = F.when(span["start"] - start >= done["at"], F.lit(MASK)).otherwise("")
            return F.struct(F.concat(done["text"], gap, mark).alias("text"), F.greatest(done["at"], span["end"] - start).alias("at"))
        own = F.filter("secrets", lambda s: (s["start"] >= start) & (s["start"] < start + F.length(whole)))
        return F.aggregate(own, nothing, copy, lambda done: F.concat(
            done["text"], F.substring(whole, done["at"] + 1, F.length(whole))))
    return documents.withColumn(text, F.when(F.size("secrets") > 0, F.array_join(F.transform(
        _parts(documents[text]), masked), "")).otherwise(documents[text]))
