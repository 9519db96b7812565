"""Catalogue search jobs: indexing, matching, ranking, facets, reverse search and document changes.

The catalogue is analysed once (see :class:`shoplens.operators.search.Corpus`) and
stored as postings sorted by term with their statistics; searches read only the
postings of their own terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import changes
from shoplens.operators import search as fts
from shoplens.operators import visits
from shoplens.operators.history import document_history
from shoplens.operators.ordering import top_k
from shoplens.session import work_path
from shoplens.sources.buckets import buckets_for, read_buckets, touched_buckets, write_buckets
from shoplens.sources.files import read_csv, write_clustered, write_csv
from shoplens.sources.prepared import built_once
from shoplens.streaming.jobs import stream_alerts, stream_catalog
from shoplens.tables import read_table, table_path

DOC_COLUMNS = schemas.DOCUMENT_COLUMNS

MATCH_ALL_QUERY = "Wireless noise-cancelling headphones"
MATCH_FIELD_QUERY = ("title", "gaming laptop")
PHRASE_QUERY = "noise cancelling"
NEAR_QUERY = ("portable speaker", 3)
RANKED_QUERY = "wireless bluetooth headphones"
FACET_QUERY = "gaming"
JSON_QUERY = ("wireless", "color", "black")
KEYWORD_TEXT = "Wireless gaming-Laptop ноутбук a headphones"
TERM_VECTOR_QUERY = "wireless headphones"
CONTAINMENT_FRAGMENT = {"wireless": True, "memory": "16gb"}
PRICE_RANGE = ("20000.00", "150000.00")
MIN_RATING = "4.00"
PAGE_SIZE = 20
SNIPPET_CONTEXT = 5
DIGEST_SIZE = 10
COMPLETIONS = "prefix string, position int, token string, docs long"
LENGTHS = "id long, length long"
STATISTICS = "term string, docs long, hits long"


_DOC_LIST = ", ".join(DOC_COLUMNS)

JSON_CONTAINMENT_SQL = """
SELECT id, tags FROM catalog_products
WHERE json_valid(tags) AND json_type(tags) = 'OBJECT'
  AND json_type(tags, '$.wireless') = 'BOOLEAN' AND CAST(json_extract(tags, '$.wireless') AS BOOLEAN)
  AND json_type(tags, '$.memory') = 'VARCHAR' AND json_extract_string(tags, '$.memory') = '16gb'
"""

CATALOG_CSV_EXPORT_SQL = "SELECT * FROM catalog_products"

DELETE_CATALOG_WHERE_SQL = """
SELECT * FROM catalog_products WHERE NOT coalesce(in_stock = false AND rating < 3.00, false)
"""

APPLY_CATALOG_CHANGES_SQL = f"""
WITH latest AS (
  SELECT * FROM catalog_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1)
SELECT {_DOC_LIST} FROM catalog_products WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {_DOC_LIST} FROM latest WHERE op IN ('insert', 'replace')
"""

CATALOG_HISTORY_SQL = f"""
WITH steps AS (
  SELECT NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS changed_at, 'insert' AS op, {_DOC_LIST} FROM catalog_products
  UNION ALL
  SELECT change_id, changed_at, op, {_DOC_LIST} FROM catalog_changes WHERE op IN ('insert', 'replace', 'delete')),
numbered AS (
  SELECT *, count(*) FILTER (op <> 'delete') OVER w AS version, lead(changed_at) OVER w AS valid_to
  FROM steps WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST))
SELECT id, CAST(version AS INTEGER) AS version, changed_at AS valid_from, valid_to,
       {_DOC_LIST.removeprefix("id, ")}
FROM numbered WHERE op <> 'delete'
"""


def _catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "catalog_products")


def _terms(spark: SparkSession, text: str) -> list[str]:
    return fts.query_terms(fts.analyse_text(spark, text))


def _index(spark: SparkSession, sf_dir: str) -> str:
    """Folder of the stored index, which the first search of a catalogue builds."""
    def store(out: str) -> str:
        write_index(fts.Corpus.of(_catalog(spark, sf_dir)), out)
        return out
    return built_once(spark, "search-index", table_path(sf_dir, "catalog_products"), store)


def _postings(spark: SparkSession, sf_dir: str, terms: list[str]) -> DataFrame:
    return stored_postings(spark, _index(spark, sf_dir), terms)


def _with_titles(ids: DataFrame, docs: DataFrame) -> DataFrame:
    return ids.join(docs.select("id", "title"), "id").select("id", "title")


def strip_catalog_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Descriptions without markup, entities decoded, white space collapsed."""
    return _catalog(spark, sf_dir).select("id", fts.strip_html(F.col("description")).alias("text"))


def tokenize_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-cased tokens with positions of every title and stripped description."""
    return fts.tokenize(fts.document_fields(_catalog(spark, sf_dir)))


def stem_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stem of every distinct catalogue token."""
    return fts.stem_vocabulary(tokenize_catalog(spark, sf_dir))


def write_index(corpus: fts.Corpus, out: str) -> None:
    """Store postings sorted by term, per-term statistics and corpus statistics under ``out``."""
    (corpus.postings.repartitionByRange("term", "id").sortWithinPartitions("term", "id", "field")
     .write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/postings"))
    fts.term_statistics(corpus.postings).write.mode("overwrite").parquet(f"{out}/terms")
    lengths = fts.document_lengths(corpus.docs, corpus.tokens)
    lengths.write.mode("overwrite").parquet(f"{out}/lengths")
    stored = corpus.docs.sparkSession.read.parquet(f"{out}/lengths")
    stored.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/corpus")


def _ranked(spark: SparkSession, index_dir: str, text: str) -> DataFrame:
    """Documents for ``text`` with their weights, from the postings and statistics of a stored index."""
    terms = _terms(spark, text)
    numbered = spark.createDataFrame(list(enumerate(terms)), "number int, term string")
    docs = spark.read.schema(STATISTICS).parquet(f"{index_dir}/terms").where(F.col("term").isin(terms)).select("term", "docs")
    hits = stored_postings(spark, index_dir, terms).join(F.broadcast(numbered), "term").join(F.broadcast(docs), "term").select(
        "*", F.lit(len(terms)).alias("n_terms"), F.lit(None).cast("string").alias("within"))
    return fts.weighted_matches(hits, *_corpus_statistics(spark, index_dir))


def _corpus_statistics(spark: SparkSession, index_dir: str) -> tuple[DataFrame, DataFrame]:
    """Length of every document, and in one row their number and mean length."""
    return (spark.read.schema(LENGTHS).parquet(f"{index_dir}/lengths"),
            spark.read.schema("documents long, mean_length double").parquet(f"{index_dir}/corpus"))


def ranked_from_index(spark: SparkSession, index_dir: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents for ``text`` answered from a stored index, without re-analysing documents.

    The postings files are sorted by term, so the filter on the query's few
    terms reaches the Parquet scan and skips every row group whose term range
    misses them; only those postings and the per-document lengths are read.
    """
    return top_k(_ranked(spark, index_dir, text), k, F.col("weight").desc(), F.col("id").asc())


def stored_postings(spark: SparkSession, index_dir: str, terms: list[str]) -> DataFrame:
    """Postings of the given terms read from a stored index (a filter pushed to the term-sorted files)."""
    return spark.read.schema(schemas.POSTINGS).parquet(f"{index_dir}/postings").where(F.col("term").isin(terms))


def matches_from_index(spark: SparkSession, index_dir: str, text: str, mode: str = "all",
                       field: str | None = None, distance: int = 0) -> DataFrame:
    """Ids matching ``text`` against a stored index: every term (``all``, optionally in one field),
    the exact ``phrase``, or all terms ``near`` each other within ``distance``."""
    tokens = fts.analyse_text(spark, text)
    terms = fts.query_terms(tokens)
    postings = stored_postings(spark, index_dir, terms)
    if mode == "all":
        return fts.match_all(postings, terms, field)
    if mode == "phrase":
        return fts.match_phrase(postings, tokens)
    if mode == "near":
        return fts.match_near(postings, terms, distance)
    raise ValueError(f"unknown match mode {mode!r}")


def build_search_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole indexing job: postings written sorted by term with their statistics; returns the postings."""
    out = work_path(spark, "search-index")
    write_index(fts.Corpus.of(_catalog(spark, sf_dir)), out)
    return spark.read.parquet(f"{out}/postings")


def match_all_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _catalog(spark, sf_dir)
    terms = _terms(spark, MATCH_ALL_QUERY)
    return _with_titles(fts.match_all(_postings(spark, sf_dir, terms), terms), docs)


def match_in_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _catalog(spark, sf_dir)
    field, text = MATCH_FIELD_QUERY
    terms = _terms(spark, text)
    return _with_titles(fts.match_all(_postings(spark, sf_dir, terms), terms, field), docs)


def match_phrase(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _catalog(spark, sf_dir)
    phrase = fts.analyse_text(spark, PHRASE_QUERY)
    postings = _postings(spark, sf_dir, fts.query_terms(phrase))
    return _with_titles(fts.match_phrase(postings, phrase), docs)


def match_near(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _catalog(spark, sf_dir)
    text, distance = NEAR_QUERY
    terms = _terms(spark, text)
    return _with_titles(fts.match_near(_postings(spark, sf_dir, terms), terms, distance), docs)


def search_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best documents for the query by weight (phrase runs and BM25), ties by lower id."""
    docs = _catalog(spark, sf_dir)
    best = ranked_from_index(spark, _index(spark, sf_dir), RANKED_QUERY)
    return best.join(docs.select("id", "title"), "id").select("id", "title", "weight")


def _matches(spark: SparkSession, sf_dir: str, text: str) -> DataFrame:
    terms = _terms(spark, text)
    return fts.match_all(_postings(spark, sf_dir, terms), terms)


def search_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches in stock, in a price range and well rated, most expensive first."""
    docs = _catalog(spark, sf_dir)
    lo, hi = PRICE_RANGE
    kept = docs.join(_matches(spark, sf_dir, FACET_QUERY), "id", "left_semi").where(
        F.col("in_stock") & F.col("price").between(F.lit(lo).cast("decimal(12,2)"), F.lit(hi).cast("decimal(12,2)"))
        & (F.col("rating") >= F.lit(MIN_RATING).cast("decimal(3,2)")))
    return top_k(kept.select("id", "title", "price", "rating"), PAGE_SIZE,
                 F.col("price").desc(), F.col("id").asc())


def search_json_attribute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches whose tags hold the attribute as that exact JSON string."""
    docs = _catalog(spark, sf_dir)
    text, key, value = JSON_QUERY
    kept = docs.join(_matches(spark, sf_dir, text), "id", "left_semi").where(
        fts.json_contains(F.col("tags"), {key: value}))
    return kept.select("id", "title")


def search_group_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and mean price per category over all matches."""
    docs = _catalog(spark, sf_dir)
    hits = docs.join(_matches(spark, sf_dir, FACET_QUERY), "id", "left_semi")
    return hits.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("matches"),
                                        F.round(F.avg("price"), 2).cast("decimal(16,2)").alias("mean_price"))


def search_hit_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first page of hits of the facet query, ordered by id."""
    docs = _catalog(spark, sf_dir)
    hits = docs.join(_matches(spark, sf_dir, FACET_QUERY), "id", "left_semi")
    return top_k(hits.select("id", "title", "category", "brand", "price"), PAGE_SIZE, F.col("id").asc())


def search_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facet value counts over all matches; these and the first page of hits are stored."""
    docs = _catalog(spark, sf_dir)
    out = work_path(spark, "search-page")
    found = docs.join(_matches(spark, sf_dir, FACET_QUERY), "id", "left_semi").select("id", "title", "category", "brand", "price")
    found.write.mode("overwrite").parquet(f"{out}/hits")
    hits = spark.read.schema(found.schema).parquet(f"{out}/hits")
    top_k(hits, PAGE_SIZE, F.col("id").asc()).coalesce(1).write.mode("overwrite").parquet(f"{out}/page")
    pairs = hits.select(F.explode(F.array(
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")))).alias("_f"))
    return pairs.groupBy("_f.facet", "_f.value").agg(F.count(F.lit(1)).cast("long").alias("cnt"))


def highlight_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snippets of the five best hits: matched words in <b>..</b> with five words of context."""
    docs = _catalog(spark, sf_dir)
    terms = _terms(spark, RANKED_QUERY)
    best = ranked_from_index(spark, _index(spark, sf_dir), RANKED_QUERY, 5)
    return snippets(docs.join(best, "id"), terms, SNIPPET_CONTEXT).select("id", "weight", "snippet")


def snippets(docs: DataFrame, terms: list[str], context: int) -> DataFrame:
    """Add ``snippet``: windows of ``context`` words around matched words, merged and joined by ' ... '."""
    text = fts.strip_html(F.col("description"))
    with_words = docs.withColumn("_words", F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>"))
                                 .otherwise(F.split(text, " ")))
    words = with_words.select("id", F.posexplode("_words").alias("wi", "word"))
    toks = words.select("id", "wi", F.explode(fts.token_array(F.col("word"))).alias("token")).where(
        F.length("token") >= fts.MIN_TOKEN_LENGTH)
    vocab = fts.stem_vocabulary(toks).where(F.col("stem").isin(terms))
    matched = toks.join(vocab, "token").groupBy("id").agg(F.array_sort(F.collect_set("wi")).alias("_m"))
    rows = with_words.join(matched, "id", "left").withColumn(
        "_m", F.coalesce(F.col("_m"), F.array().cast("array<int>")))
    n = F.size("_words")
    marked = F.transform("_words", lambda w, i: F.when(F.array_contains(F.col("_m"), i),
                                                       F.concat(F.lit("<b>"), w, F.lit("</b>"))).otherwise(w))
    wins = F.transform("_m", lambda m: F.struct(F.greatest(m - context, F.lit(0)).alias("s"),
                                                F.least(m + context, n - 1).alias("e")))
    empty = F.array().cast("array<struct<s:int,e:int>>")

    def merge(acc, w):
        last = F.element_at(acc, -1)
        joined = F.concat(F.slice(acc, 1, F.size(acc) - 1),
                          F.array(F.struct(last["s"].alias("s"), F.greatest(last["e"], w["e"]).alias("e"))))
        return F.when((F.size(acc) > 0) & (w["s"] <= last["e"] + 1), joined).otherwise(F.concat(acc, F.array(w)))

    merged = F.aggregate(wins, empty, merge)
    snippet = F.array_join(F.transform(merged, lambda w: F.array_join(
        F.slice(marked, w["s"] + 1, w["e"] - w["s"] + 1), " ")), " ... ")
    return rows.withColumn("snippet", F.coalesce(snippet, F.lit(""))).drop("_words", "_m")


def keyword_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per word of the search text: position, token, stem, and its documents and hits in the catalogue."""
    tokens = fts.analyse_text(spark, KEYWORD_TEXT)
    words = spark.createDataFrame([(t.qpos, t.token, t.stem) for t in tokens],
                                  "qpos int, tokenized string, normalized string")
    postings = _postings(spark, sf_dir, sorted({t.stem for t in tokens}))
    stats = fts.term_statistics(postings).withColumnRenamed("term", "normalized")
    return words.join(stats, "normalized", "left").select(
        "qpos", "tokenized", "normalized", F.coalesce(F.col("docs"), F.lit(0)).cast("long").alias("docs"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"))


def term_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored English term vector of title and description per product."""
    return fts.term_vectors(_catalog(spark, sf_dir))


def rank_term_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Database-style ranking on the term vectors: AND match, scored by frequency and closeness."""
    docs = _catalog(spark, sf_dir)
    terms = _terms(spark, TERM_VECTOR_QUERY)
    def store(out: str) -> str:
        fts.term_vectors(docs).write.parquet(out)
        return out
    vectors = spark.read.parquet(built_once(spark, "term-vectors", table_path(sf_dir, "catalog_products"), store))
    ranked = fts.rank_term_vectors(vectors, terms)
    best = top_k(ranked, 10, F.col("rank").desc(), F.col("id").asc())
    return best.join(docs.select("id", "title"), "id").select("id", "title", "rank")


def json_containment_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products whose tags contain the fragment, types included."""
    docs = _catalog(spark, sf_dir)
    return docs.where(fts.json_contains(F.col("tags"), CONTAINMENT_FRAGMENT)).select("id", "tags")


def percolate_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each product, the saved queries it satisfies, with their user and channel."""
    saved = read_table(spark, sf_dir, "saved_queries")
    postings = spark.read.schema(schemas.POSTINGS).parquet(f"{_index(spark, sf_dir)}/postings")
    return fts.saved_query_matches(postings, saved).select("query_id", "id", "user_id", "channel")


def saved_search_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best products for every saved search, as a digest for its user, from the stored index."""
    saved, index = read_table(spark, sf_dir, "saved_queries"), _index(spark, sf_dir)
    postings = spark.read.schema(schemas.POSTINGS).parquet(f"{index}/postings")
    statistics = spark.read.schema(STATISTICS).parquet(f"{index}/terms")
    best = fts.best_for_saved_queries(postings, saved, statistics, _corpus_statistics(spark, index)[1], DIGEST_SIZE)
    return best.join(saved.select("query_id", "user_id", "channel"), "query_id").select(
        "query_id", "position", "id", "weight", "user_id", "channel")


def search_demand_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What shoppers search for, how often they then view a product, and how many products hold all its words.

    Searches without words form the row with an empty query.
    """
    out = work_path(spark, "search-demand")
    typed = visits.searches(read_table(spark, sf_dir, "clickstream"))
    asked = typed.withColumn("query", fts.normal_query(fts.decode_url_text(F.col("text")))).groupBy("query", "user_id").agg(
        F.sum("searches").alias("searches"), F.sum("followed").alias("followed"))
    asked = asked.groupBy("query").agg(F.sum("searches").alias("searches"), F.count("*").alias("users"), F.sum("followed").alias("followed"))
    asked.write.parquet(out)
    asked = spark.read.schema(asked.schema).parquet(out)
    queries = asked.select(F.col("query").alias("query_id"), F.lit(None).cast("string").alias("field"), F.array("query").alias("terms"))
    postings = spark.read.schema(schemas.POSTINGS).parquet(f"{_index(spark, sf_dir)}/postings")
    offered = fts.saved_query_matches(postings, queries).groupBy(F.col("query_id").alias("query")).agg(F.count("*").alias("products"))
    return asked.join(offered, "query", "left").select(
        "query", "searches", "users", "followed", F.coalesce("products", F.lit(0)).cast("long").alias("products"))


def build_autocomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: store the ten commonest words for every beginning of a catalogue word, sorted by beginning."""
    out = work_path(spark, "autocomplete")
    write_clustered(fts.completions(tokenize_catalog(spark, sf_dir)), out, None, ["prefix", "position"])
    return spark.read.schema(COMPLETIONS).parquet(out)


def complete_word(spark: SparkSession, completions_dir: str, beginning: str) -> DataFrame:
    """The stored completions of what a user has typed; only row groups that can hold it are read."""
    stored = spark.read.schema(COMPLETIONS).parquet(completions_dir)
    return stored.where(F.col("prefix") == beginning.lower()).orderBy("position")


def apply_catalog_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inserts, replaces and deletes applied by id, last change winning; writes the next catalogue."""
    docs = _catalog(spark, sf_dir)
    chg = read_table(spark, sf_dir, "catalog_changes")
    out = work_path(spark, "catalog-next")
    changes.changes_of_missing(docs, chg).select("change_id", "batch_id", "op", "id").write.mode("overwrite").parquet(f"{out}/missing_ids")
    changes.apply_document_changes(docs, chg).write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog").select(*DOC_COLUMNS)


def catalog_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: store every version of each catalogue document with the time in which it was valid."""
    out = work_path(spark, "catalog-history")
    history = document_history(_catalog(spark, sf_dir), read_table(spark, sf_dir, "catalog_changes"))
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def updated_statistics(stats: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Term statistics after removing and adding postings, without rescanning the index."""
    def signed(p: DataFrame, sign: int) -> DataFrame:
        return p.groupBy("term").agg((F.countDistinct("id") * sign).alias("docs"), (F.sum("tf") * sign).alias("hits"))
    allp = stats.select("term", "docs", "hits").unionByName(signed(removed, -1)).unionByName(signed(added, 1))
    out = allp.groupBy("term").agg(F.sum("docs").cast("long").alias("docs"), F.sum("hits").cast("long").alias("hits"))
    return out.where(F.col("docs") > 0)


def update_search_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring stored postings up to date with the catalogue changes without a full rebuild.

    The postings lie in buckets of ids; only buckets holding a changed id are read
    and written again, and the term statistics are adjusted by the postings removed
    and added instead of rescanning the index.
    """
    docs = _catalog(spark, sf_dir)
    chg = read_table(spark, sf_dir, "catalog_changes")
    out = work_path(spark, "search-index-updated")
    n = buckets_for(docs.count())
    corpus = fts.Corpus.of(docs)
    write_buckets(corpus.postings.select(*schemas.POSTINGS.fieldNames()), f"{out}/postings", n)
    before = read_buckets(spark, f"{out}/postings", schemas.POSTINGS)
    fts.term_statistics(before).write.parquet(f"{out}/terms-before")
    changed = chg.select("id").distinct()
    touched = touched_buckets(changed, n)
    old = read_buckets(spark, f"{out}/postings", schemas.POSTINGS, touched)
    old.join(changed, "id", "left_semi").write.parquet(f"{out}/removed")
    nxt_docs = changes.apply_document_changes(docs, chg).join(changed, "id", "left_semi")
    fts.Corpus.of(nxt_docs).postings.select(*schemas.POSTINGS.fieldNames()).write.parquet(f"{out}/added")
    removed, added = (spark.read.schema(schemas.POSTINGS).parquet(f"{out}/{name}") for name in ("removed", "added"))
    kept = old.join(changed, "id", "left_anti").select(*schemas.POSTINGS.fieldNames())
    write_buckets(kept.unionByName(added), f"{out}/postings", n, touched)
    updated_statistics(spark.read.parquet(f"{out}/terms-before"), removed, added).write.parquet(f"{out}/terms")
    return read_buckets(spark, f"{out}/postings", schemas.POSTINGS)


def delete_catalog_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove out-of-stock, poorly rated documents (a null rating never matches); postings follow."""
    docs = _catalog(spark, sf_dir)
    out = work_path(spark, "catalog-deleted")
    pred = (F.col("in_stock") == F.lit(False)) & (F.col("rating") < F.lit("3.00").cast("decimal(3,2)"))
    nxt = changes.delete_where(docs, pred)
    nxt.write.mode("overwrite").parquet(f"{out}/catalog")
    gone = docs.join(nxt.select("id"), "id", "left_anti").select("id")
    fts.Corpus.of(docs).postings.join(gone, "id", "left_anti").write.mode("overwrite").parquet(f"{out}/postings")
    return spark.read.parquet(f"{out}/catalog").select(*DOC_COLUMNS)


def catalog_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the catalogue as UTF-8 CSV (tags as JSON text) and read it back with its types."""
    out = work_path(spark, "catalog-csv")
    write_csv(_catalog(spark, sf_dir), out)
    return read_csv(spark, out, schemas.CATALOG_PRODUCTS)


def stream_catalog_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue changes applied as a stream, batch by batch, with postings kept current."""
    root = work_path(spark, "catalog-stream")
    return stream_catalog(spark, _catalog(spark, sf_dir), table_path(sf_dir, "catalog_changes"), root)


def stream_percolate_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alerts for saved queries as inserted or replaced documents arrive."""
    root = work_path(spark, "alerts-stream")
    saved = read_table(spark, sf_dir, "saved_queries")
    return stream_alerts(spark, saved, table_path(sf_dir, "catalog_changes"), root)
