"""Full-text search over a document DataFrame: analysis, postings, matching and ranking.

Analysis runs as Spark expressions: markup is stripped with regular
expressions, tokens are runs of Unicode letters, digits and '_' (lower-cased,
numbered from 1 per field, tokens shorter than two characters dropped but
still counted), and stems come from the distinct vocabulary only (one
Arrow-batched Python call per vocabulary batch, joined back).

The searchable form of a corpus is a postings table ``(term, id, field, tf,
positions)``.  Queries are data, not a query language: a list of terms, a
phrase, a proximity group.  Every match is a filter of the postings to the
query's few terms followed by grouping per document, so no step pairs every
query with every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.group import GroupedData

from shoplens.functions import matching, stemmers
from shoplens.functions.matching import BM25_B, BM25_K1, all_matches, best_matches
from shoplens.functions.stemmers import stem_series, stem_token

# Ship these helpers to Python workers with the UDF itself, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(stemmers)
cloudpickle.register_pickle_by_value(matching)

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
MIN_TOKEN_LENGTH = 2
#: Postings in a block of documents and saved queries in a share that meet in one group, about, and the fewest blocks.
BLOCK_POSTINGS, SHARE_SEARCHES, LEAST_BLOCKS = 1_000_000, 50_000, 16

# Named character references decoded when stripping markup (&nbsp; becomes a plain space).
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&nbsp;": " ",
                  "&ndash;": "–", "&mdash;": "—"}
_ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z]+);"

# English stop words left out of term vectors.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on",
              "or", "the", "to", "with"]


# ------------------------------------------------------------------ analysis

def _decode_entity(e: Column) -> Column:
    """Text of one character reference; unknown names stay as written."""
    expr = e
    for name, text in NAMED_ENTITIES.items():
        expr = F.when(e == name, F.lit(text)).otherwise(expr)
    digits = F.regexp_extract(e, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
    is_hex = e.startswith("&#x") | e.startswith("&#X")
    code = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("long")
    as_text = F.decode(F.unhex(F.lpad(F.conv(code.cast("string"), 10, 16), 8, "0")), "UTF-32")
    valid = code.isNotNull() & (code > 0) & (code <= 0x10FFFF) & ~((code >= 0xD800) & (code <= 0xDFFF))
    numeric = F.when(valid, as_text).otherwise(e)
    return F.when(e.startswith("&#"), numeric).otherwise(expr)


def strip_html(text: Column) -> Column:
    """Description text without markup.

    Comments, script and style elements (with their content) and every other
    tag become one space; character references are decoded in one pass (so
    ``&amp;lt;`` gives ``&lt;``); runs of white space become one space; the
    result is trimmed.  Null stays null.
    """
    t = F.regexp_replace(text, r"(?s)<!--.*?-->", " ")
    t = F.regexp_replace(t, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")
    t = F.regexp_replace(t, r"<[A-Za-z/!?][^>]*>", " ")
    parts = F.split(t, _ENTITY, -1)
    refs = F.regexp_extract_all(t, F.lit(_ENTITY), 0)
    decoded = F.array_join(F.zip_with(parts, refs, lambda p, r: F.concat(
        F.coalesce(p, F.lit("")), F.coalesce(_decode_entity(r), F.lit("")))), "")
    collapsed = F.regexp_replace(decoded, r"(?U)\s+", " ")
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.trim(collapsed))


def token_array(text: Column) -> Column:
    """All tokens of a text in order, lower-cased (short ones included, so positions stay right)."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def document_fields(docs: DataFrame) -> DataFrame:
    """(id, field, text): the title and the stripped description of every document."""
    return docs.select("id", F.explode(F.array(
        F.struct(F.lit("title").alias("field"), F.col("title").alias("text")),
        F.struct(F.lit("description").alias("field"), strip_html(F.col("description")).alias("text")),
    )).alias("_f")).select("id", "_f.field", "_f.text").where(F.col("text").isNotNull())


def tokenize(fields: DataFrame, key: str = "id") -> DataFrame:
    """(key, field, pos, token) for every kept token; positions count from 1 over all tokens."""
    exploded = fields.select(key, "field", F.posexplode(token_array(F.col("text"))).alias("_p", "token"))
    return exploded.where(F.length("token") >= MIN_TOKEN_LENGTH).select(
        key, "field", (F.col("_p") + 1).cast("int").alias("pos"), "token")


# Marked nondeterministic only as an optimisation barrier: otherwise Catalyst
# pushes filters on the stem through the vocabulary join and the distinct,
# and would run Python once per word occurrence instead of once per word.
_stem_batch = F.pandas_udf(stem_series, T.StringType()).asNondeterministic()


def stem_vocabulary(tokens: DataFrame) -> DataFrame:
    """(token, stem) for every distinct token: Porter for Latin words, Snowball for Cyrillic ones."""
    vocab = tokens.select("token").distinct()
    return vocab.select("token", _stem_batch(F.col("token")).alias("stem"))


def build_postings(tokens: DataFrame, vocab: DataFrame, key: str = "id") -> DataFrame:
    """One row per (term, key, field): term frequency and ascending positions.

    Occurrences are first combined per (key, field, token), so the join to the
    vocabulary carries one row per distinct word of a field, not one per
    occurrence; words with the same stem are then merged.
    """
    per_word = tokens.groupBy(key, "field", "token").agg(F.collect_list("pos").alias("_pos"))
    stemmed = per_word.join(vocab, "token")
    merged = stemmed.groupBy(F.col("stem").alias("term"), key, "field").agg(
        F.array_sort(F.flatten(F.collect_list("_pos"))).alias("positions"))
    return merged.select("term", key, "field", F.size("positions").cast("int").alias("tf"),
                         F.col("positions").cast("array<int>"))


def term_statistics(postings: DataFrame, key: str = "id") -> DataFrame:
    """Documents and hits per term."""
    return postings.groupBy("term").agg(F.countDistinct(key).cast("long").alias("docs"),
                                        F.sum("tf").cast("long").alias("hits"))


def document_lengths(docs: DataFrame, tokens: DataFrame, key: str = "id") -> DataFrame:
    """Kept tokens per document over both fields (0 for a document without any)."""
    counts = tokens.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return docs.select(key).join(counts, key, "left").select(
        key, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("length"))


@dataclass
class Corpus:
    """A document table and its analysed forms, built lazily from the same plan."""

    docs: DataFrame
    tokens: DataFrame
    vocab: DataFrame
    postings: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        tokens = tokenize(document_fields(docs))
        vocab = stem_vocabulary(tokens)
        return cls(docs, tokens, vocab, build_postings(tokens, vocab))

    def postings_for(self, terms: Sequence[str]) -> DataFrame:
        """Postings of the given terms only: tokens are filtered to the words stemming to them first."""
        words = self.vocab.where(F.col("stem").isin(list(terms)))
        hits = self.tokens.join(words, "token")
        return (hits.groupBy(F.col("stem").alias("term"), "id", "field")
                .agg(F.array_sort(F.collect_list("pos")).alias("positions"))
                .select("term", "id", "field", F.size("positions").cast("int").alias("tf"),
                        F.col("positions").cast("array<int>")))


# ------------------------------------------------------------------ queries

@dataclass(frozen=True)
class QueryToken:
    qpos: int
    token: str
    stem: str


def analyse_text(spark: SparkSession, text: str) -> list[QueryToken]:
    """Analyse a query text exactly as a document field (same expressions, same stemmer)."""
    one = spark.createDataFrame([(text,)], "text string")
    rows = one.select(F.posexplode(token_array(F.col("text"))).alias("p", "token")).collect()
    return [QueryToken(r["p"] + 1, r["token"], stem_token(r["token"]))
            for r in rows if len(r["token"]) >= MIN_TOKEN_LENGTH]


def query_terms(tokens: Sequence[QueryToken]) -> list[str]:
    """Distinct stems in order of first appearance."""
    seen: list[str] = []
    for t in tokens:
        if t.stem not in seen:
            seen.append(t.stem)
    return seen


def match_all(postings: DataFrame, terms: Sequence[str], field: str | None = None) -> DataFrame:
    """Ids of documents holding every term (in one named field, or across fields)."""
    if not terms:
        return postings.sparkSession.createDataFrame([], "id long")
    rows = postings.where(F.col("term").isin(list(terms)))
    if field is not None:
        rows = rows.where(F.col("field") == field)
    return (rows.groupBy("id").agg(F.countDistinct("term").alias("_n"))
            .where(F.col("_n") == len(set(terms))).select("id"))


def match_phrase(postings: DataFrame, phrase: Sequence[QueryToken]) -> DataFrame:
    """Ids where, inside one field, the phrase's stems sit at the phrase's own relative positions.

    Each occurrence of a phrase stem votes for the phrase start it implies;
    a start voted for by every phrase element is a match.
    """
    spark = postings.sparkSession
    if not phrase:
        return spark.createDataFrame([], "id long")
    base = phrase[0].qpos
    elements = spark.createDataFrame([(i, t.stem, t.qpos - base) for i, t in enumerate(phrase)],
                                     "elem int, term string, offset int")
    rows = postings.where(F.col("term").isin(list({t.stem for t in phrase})))
    occ = rows.select("id", "field", "term", F.explode("positions").alias("pos"))
    votes = occ.join(F.broadcast(elements), "term").select(
        "id", "field", (F.col("pos") - F.col("offset")).alias("start"), "elem")
    full = votes.groupBy("id", "field", "start").agg(F.countDistinct("elem").alias("_n")).where(
        F.col("_n") == len(phrase))
    return full.select("id").distinct()


def match_near(postings: DataFrame, terms: Sequence[str], distance: int) -> DataFrame:
    """Ids where one field holds an occurrence of each term within a span of fewer than d + k words.

    Positions of the query terms are gathered per (document, field), which is
    bounded by the size of one field, and swept once in order: at each occurrence
    the last places of all terms span the shortest window that ends there.
    """
    if not terms:
        return postings.sparkSession.createDataFrame([], "id long")
    wanted = list(dict.fromkeys(terms))
    k = len(wanted)
    number = F.array_position(F.array(*map(F.lit, wanted)), F.col("term")).cast("int") - 1
    places = F.transform("positions", lambda p: F.struct(p.alias("pos"), number.alias("term")))
    per_field = (postings.where(F.col("term").isin(wanted)).select("id", "field", places.alias("_p"))
                 .groupBy("id", "field").agg(F.array_sort(F.flatten(F.collect_list("_p"))).alias("_p"), F.count("*").alias("_n"))
                 .where(F.col("_n") == k))
    nowhere = F.array_repeat(F.lit(None).cast("int"), k)

    def sweep(seen: Column, at: Column) -> Column:
        last = F.transform(seen["last"], lambda place, i: F.when(i == at["term"], at["pos"]).otherwise(place))
        all_seen = ~F.exists(last, lambda place: place.isNull())
        span = F.when(all_seen, at["pos"] - F.array_min(last) + 1)
        return F.struct(last.alias("last"), F.least(seen["span"], span).alias("span"))
    shortest = F.aggregate("_p", F.struct(nowhere.alias("last"), F.lit(None).cast("int").alias("span")), sweep,
                           lambda seen: seen["span"])
    return per_field.where(shortest < distance + k).select("id").distinct()


def _longest_run(hits: Column) -> Column:
    """Longest run of query terms found consecutively and in order among the hits of one field.

    Term i at position p belongs to the diagonal ``p - i``; on one diagonal,
    consecutive numbers of terms are consecutive words.
    """
    places = F.array_sort(F.flatten(F.transform(hits, lambda h: F.transform(
        h["positions"], lambda p: F.struct((p - h["number"]).alias("diagonal"), h["number"].alias("number"))))))

    def extend(run: Column, at: Column) -> Column:
        goes_on = (at["diagonal"] == run["diagonal"]) & (at["number"] == run["number"] + 1)
        length = F.when(goes_on, run["length"] + 1).otherwise(1)
        return F.struct(at["diagonal"].alias("diagonal"), at["number"].alias("number"), length.alias("length"),
                        F.greatest(run["longest"], length).alias("longest"))
    none = F.struct(F.lit(None).cast("int").alias("diagonal"), F.lit(None).cast("int").alias("number"),
                    F.lit(0).alias("length"), F.lit(0).alias("longest"))
    return F.aggregate(places, none, extend, lambda run: run["longest"])


def _idf(holding: Column, documents: Column) -> Column:
    return F.log(1 + (documents - holding + 0.5) / (holding + 0.5))


def _bm25(hits: Column, n_terms: Column, length: Column, documents: Column, mean_length: Column) -> Column:
    """BM25 of one document over both fields as one text.

    ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))`` with N documents and n holding the
    term; lengths are kept tokens, normalised by their mean over all documents.
    """
    def part(number: Column) -> Column:
        own = F.filter(hits, lambda h: h["number"] == number)
        tf = F.aggregate(own, F.lit(0), lambda total, h: total + h["tf"])
        return _idf(own[0]["docs"], documents) * tf * (BM25_K1 + 1) / (tf + BM25_K1 * (1 - BM25_B + BM25_B * length / mean_length))
    return F.aggregate(F.sequence(F.lit(0), n_terms - 1), F.lit(0.0), lambda total, number: total + part(number))


def weighted_matches(hits: DataFrame, lengths: DataFrame, corpus: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Documents holding every term with ``weight = 1000 * runs + floor(999 * s / (1 + s))``.

    ``hits`` has a row for every posting of a query's terms: the query's ``keys``,
    ``n_terms`` and ``within`` (the field that must hold all terms, null for any),
    the term's ``number`` in the query and ``docs``, and the posting's id, field, tf
    and positions.  ``runs`` adds up the longest runs of the fields, ``s`` is the
    BM25 score; both always cover all fields.  ``lengths`` and ``corpus`` are the
    statistics stored with an index.
    """
    found = hits.groupBy(*keys, "n_terms", "within", "id").agg(
        F.collect_list(F.struct("number", "field", "docs", "tf", "positions")).alias("_hits"))
    held = F.array_distinct(F.transform(
        F.filter("_hits", lambda h: F.col("within").isNull() | (h["field"] == F.col("within"))), lambda h: h["number"]))
    scored = found.where(F.size(held) == F.col("n_terms")).join(lengths, "id").crossJoin(F.broadcast(corpus))
    fields = F.array_distinct(F.transform("_hits", lambda h: h["field"]))
    runs = F.aggregate(fields, F.lit(0), lambda total, field: total + _longest_run(
        F.filter("_hits", lambda h: h["field"] == field)))
    scored = scored.withColumn("_s", _bm25(F.col("_hits"), F.col("n_terms"), F.col("length"), F.col("documents"), F.col("mean_length")))
    weight = runs.cast("long") * 1000 + F.floor(999 * F.col("_s") / (1 + F.col("_s")))
    return scored.select(*keys, "id", weight.cast("long").alias("weight"))


# ------------------------------------------------------------------ saved queries

def saved_query_stems(saved: DataFrame) -> DataFrame:
    """(query_id, within, term, first): the distinct stems of every saved query with their first place.

    Each entry of ``terms`` is analysed like a field; a query without stems has no row.
    """
    entries = saved.select("query_id", F.col("field").alias("within"), F.posexplode("terms").alias("_entry", "text"))
    tokens = entries.select("query_id", "within", "_entry", F.posexplode(token_array(F.col("text"))).alias("_p", "token")).where(
        F.length("token") >= MIN_TOKEN_LENGTH)
    return tokens.join(stem_vocabulary(tokens), "token").groupBy("query_id", "within", F.col("stem").alias("term")).agg(
        F.min(F.struct("_entry", "_p")).alias("first"))


def _by_parts(postings: DataFrame, key: Sequence[str], searches: DataFrame, n_searches: int) -> GroupedData:
    """Every part of the documents together with every part of the searches, as :mod:`shoplens.functions.matching` takes them.

    What is shuffled grows with the documents and with the searches, but not with the
    matches, and no group holds more than one part of each.
    """
    blocks = max(LEAST_BLOCKS, -(-postings.count() // BLOCK_POSTINGS))
    shares = max(1, -(-n_searches // SHARE_SEARCHES))
    others = [c for c in ("tf", "positions") if c in postings.columns]
    held = postings.where(F.col(key[0]).isNotNull()).select(
        F.pmod(F.xxhash64(key[0]), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.struct(*key).alias("document"), "term", "field", *others)
    asked = searches.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            F.pmod(F.xxhash64("search"), F.lit(shares)).cast("int").alias("share"), "*")
    return held.unionByName(asked, allowMissingColumns=True).groupBy("block", "share")


def saved_query_matches(postings: DataFrame, saved: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Every saved query with every document that satisfies it: the query without ``field`` and ``terms``, and ``key``.

    ``key`` names columns of the postings, first the document's number.  The postings
    are read twice; callers that can release them afterwards should pass them persisted.
    """
    wanted = saved_query_stems(saved).groupBy("query_id", "within").agg(F.collect_list("term").alias("terms"))
    carried = [c for c in saved.columns if c not in ("field", "terms")]
    searches = wanted.join(saved.select(*carried), "query_id").select(F.struct(*carried).alias("search"), "within", "terms")
    parts = _by_parts(postings.select(*key, "term", "field"), key, searches, saved.count())
    schema = T.StructType([searches.schema["search"], T.StructField("documents", T.ArrayType(postings.select(*key).schema))])
    return parts.applyInArrow(all_matches, schema).select("search.*", F.explode("documents").alias("_d")).select(*carried, "_d.*")


def best_for_saved_queries(postings: DataFrame, saved: DataFrame, statistics: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """(query_id, id, weight, position): the ``k`` best documents of every saved query, weighed as in :func:`weighted_matches`."""
    stems = saved_query_stems(saved).join(statistics.select("term", "docs"), "term", "left").crossJoin(F.broadcast(corpus))
    idf = _idf(F.coalesce("docs", F.lit(0)), F.col("documents"))
    searches = stems.groupBy(F.struct("query_id").alias("search"), "within", "mean_length").agg(
        F.array_sort(F.collect_list(F.struct("first", "term", idf.alias("idf")))).alias("_t")).select(
        "search", "within", "mean_length", F.col("_t.term").alias("terms"), F.col("_t.idf").alias("idf"))
    parts = _by_parts(postings, ["id"], searches, saved.count())
    schema = T.StructType([searches.schema["search"], T.StructField("document", postings.select("id").schema),
                           T.StructField("weight", T.LongType())])
    best = parts.applyInArrow(best_matches(k), schema)
    return best_per_group(best.select("search.query_id", "document.id", "weight"), "query_id", k, F.col("weight").desc(), F.col("id"))


def best_per_group(df: DataFrame, group: str, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of every group with their ``position`` from 1.

    Spark cuts each task's groups to ``k`` rows before the shuffle, so a large group never meets whole in one task.
    """
    ranked = df.withColumn("position", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("position") <= k)


# ------------------------------------------------------------------ search texts in URLs

# Percent escapes that make up one well-formed UTF-8 character, by its number of bytes.
_NEXT = "%[89AB][0-9A-F]"
_ESCAPED_CHARACTER = "|".join([
    "%[0-7][0-9A-F]",
    f"%(?:C[2-9A-F]|D[0-9A-F]){_NEXT}",
    f"%(?:E0%[AB][0-9A-F]|E[1-9A-CEF]{_NEXT}|ED%[89][0-9A-F]){_NEXT}",
    f"%(?:F0%[9AB][0-9A-F]|F[1-3]{_NEXT}|F4%8[0-9A-F]){_NEXT}{_NEXT}"])


def decode_url_text(text: Column) -> Column:
    """A parameter's value as typed: '+' is a space, escapes are UTF-8, and broken escapes stay as written."""
    pieces = F.regexp_extract_all(F.translate(text, "+", " "), F.lit(rf"(?i)(?:{_ESCAPED_CHARACTER})+|[^%]+|%"), 0)
    escaped = lambda piece: piece.startswith("%") & (F.length(piece) > 1)
    return F.array_join(F.transform(pieces, lambda piece: F.when(
        escaped(piece), F.decode(F.unhex(F.replace(piece, F.lit("%"), F.lit(""))), "UTF-8")).otherwise(piece)), "")


def normal_query(text: Column) -> Column:
    """The kept tokens of a search text, in order, joined by one space."""
    return F.array_join(F.filter(token_array(text), lambda t: F.length(t) >= MIN_TOKEN_LENGTH), " ")


# ------------------------------------------------------------------ completions

def completions(tokens: DataFrame, k: int = 10, least_length: int = 2) -> DataFrame:
    """(prefix, position, token, docs): for every beginning of a word the ``k`` words that most documents hold.

    Ties go to the word that sorts first.  Each word is counted once per document.
    """
    words = tokens.groupBy("token").agg(F.countDistinct("id").alias("docs"))
    ends = F.sequence(F.lit(least_length), F.length("token"))
    beginnings = words.where(F.length("token") >= least_length).select(
        F.explode(ends).alias("_end"), "token", "docs").select(F.expr("substring(token, 1, _end)").alias("prefix"), "token", "docs")
    return best_per_group(beginnings, "prefix", k, F.col("docs").desc(), F.col("token")).select(
        "prefix", "position", "token", "docs")


# ------------------------------------------------------------------ JSON attributes

def json_value_equals(v: Column, path: str, value) -> Column:
    """The JSON value at ``path`` of variant ``v`` equals ``value`` with the same JSON type.

    ``12`` and ``"12"`` differ, ``true`` and ``"yes"`` differ, and a JSON null
    matches only ``None``; a missing key never matches.
    """
    at = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(at)
    if value is None:
        return F.coalesce(F.is_variant_null(at), F.lit(False))
    if isinstance(value, bool):
        return F.coalesce((kind == "BOOLEAN") & (F.try_variant_get(v, path, "boolean") == F.lit(value)),
                          F.lit(False))
    if isinstance(value, (int, float)):
        numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE",
                                                          "FLOAT")
        return F.coalesce(numeric & (F.try_variant_get(v, path, "double") == F.lit(float(value))),
                          F.lit(False))
    if isinstance(value, str):
        return F.coalesce((kind == "STRING") & (F.try_variant_get(v, path, "string") == F.lit(value)),
                          F.lit(False))
    if isinstance(value, dict):
        cond = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
        for k, sub in value.items():
            cond = cond & json_value_equals(v, f"{path}['{_escape_key(k)}']", sub)
        return cond
    import json
    return F.coalesce(F.to_json(at) == F.to_json(F.parse_json(F.lit(json.dumps(value)))), F.lit(False))


def _escape_key(k: str) -> str:
    return k.replace("\\", "\\\\").replace("'", "\\'")


def json_contains(text: Column, fragment: dict) -> Column:
    """``text`` parses as a JSON object holding every key of ``fragment`` with an equal value of the same type."""
    v = F.try_parse_json(text)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    cond = is_object
    for k, value in fragment.items():
        cond = cond & json_value_equals(v, f"$['{_escape_key(k)}']", value)
    return cond


# ------------------------------------------------------------------ term vectors

def term_vectors(docs: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Per document: one entry per distinct stem of title then description, stop words left out.

    Description positions continue after the title's last token position.
    """
    fields = document_fields(docs)
    title_len = docs.select("id", F.size(token_array(F.col("title"))).alias("_off"))
    toks = tokenize(fields).join(title_len, "id").withColumn(
        "pos", F.when(F.col("field") == "description", F.col("pos") + F.col("_off")).otherwise(F.col("pos")))
    toks = toks.where(~F.col("token").isin(STOP_WORDS))
    vocab = vocab if vocab is not None else stem_vocabulary(toks)
    per_term = toks.join(vocab, "token").groupBy("id", F.col("stem").alias("term")).agg(
        F.array_sort(F.collect_list("pos")).cast("array<int>").alias("positions"))
    per_doc = per_term.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("term", "positions"))).alias("terms"))
    empty = F.array().cast("array<struct<term:string,positions:array<int>>>")
    return docs.select("id").join(per_doc, "id", "left").select(
        "id", F.coalesce(F.col("terms"), empty).alias("terms"))


def rank_term_vectors(vectors: DataFrame, terms: Sequence[str]) -> DataFrame:
    """AND match on stored term vectors, scored without corpus statistics.

    ``rank = sum over terms of (1 + ln tf) / (1 + gap)``, where ``gap`` is the
    smallest distance between positions of different query terms minus one
    (0 for a single-term query): frequent terms and terms close together rank
    higher.
    """
    wanted = F.array(*[F.lit(t) for t in terms])
    hit = F.filter("terms", lambda e: F.array_contains(wanted, e["term"]))
    matched = vectors.select("id", hit.alias("_h")).where(F.size("_h") == len(set(terms)))
    tf_part = F.aggregate(F.transform("_h", lambda e: 1 + F.log(F.size(e["positions"]).cast("double"))),
                          F.lit(0.0), lambda a, x: a + x)
    occ = F.array_sort(F.flatten(F.transform("_h", lambda e: F.transform(
        e["positions"], lambda p: F.struct(p.alias("pos"), e["term"].alias("term"))))))
    # the closest words of different terms are neighbours among all occurrences
    before = F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("term"), F.lit(None).cast("int").alias("gap"))
    closest = F.aggregate(occ, before, lambda last, at: F.struct(
        at["pos"].alias("pos"), at["term"].alias("term"), F.least(last["gap"], F.when(
            last["term"] != at["term"], at["pos"] - last["pos"])).alias("gap")), lambda last: F.coalesce(last["gap"], F.lit(1)))
    return matched.select("id", (tf_part / closest.cast("double")).alias("rank"))
