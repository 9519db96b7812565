"""Quality rules: a table of thresholds compiled into one projection of text measures.

Everything here is built from Spark's own functions, so the whole check runs as
one narrow projection over the documents: no shuffle and no Python on executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import bind

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish, as prose writes them inside a sentence.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "are", "with", "as", "be", "this",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "ist", "nicht", "ein", "eine", "auf",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "est", "pour", "dans", "qui",
    "el", "los", "las", "y", "se", "por", "con", "para", "del", "al", "lo", "como", "una",
]


class Rule(NamedTuple):
    """A text passes when ``at_least <= measure <= at_most``; None leaves that side open."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: A text must have at least 50 words, of which at most half lie in repeated passages.
BASE_RULES = [
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_words", "repeat_share", at_most=0.5),
]

#: Bounds that ordinary prose in the four languages keeps with a wide margin.
RULES = [
    Rule("word_length", "mean_word_length", at_least=2, at_most=15),
    Rule("symbols", "symbols_per_word", at_most=0.1),
    Rule("no_stop_words", "stop_word_share", at_least=0.03),
    Rule("repeated_lines", "duplicate_line_share", at_most=0.3),
]


def _words_in_repeats(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Most texts repeat no window, which distinct hashes prove.  In the others,
    windows are sorted as single numbers, a hash above the position, so that
    equal windows become neighbours; only windows that share their hash with a
    neighbour are then compared as text.
    """
    n = F.size(words).cast("long")

    def numbered(code: Column, i: Column) -> Column:
        return F.coalesce(F.pmod(code, F.call_function("div", F.lit(2 ** 62), n)) * n + i, F.lit(0).cast("long"))

    def slot(x: Column) -> Column:
        return F.call_function("div", x, n)

    def same_as_neighbour(items: Column, key: Callable[[Column], Column]) -> Column:
        def test(x: Column, k: Column) -> Column:
            before = F.when(k > 0, key(F.get(items, k - 1)) == key(x))
            return F.coalesce(before, F.lit(False)) | F.coalesce(key(F.get(items, k + 1)) == key(x), F.lit(False))
        return F.filter(items, test)

    def text_and_place(x: Column) -> Column:
        i = (x % n).cast("int")
        return F.struct(F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("text"), i.alias("at"))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def among(hashes: Column) -> Column:
        codes = F.sort_array(F.transform(hashes, numbered))
        suspects = bind(codes, lambda c: F.sort_array(F.transform(same_as_neighbour(c, slot), text_and_place)))
        places = bind(suspects, lambda s: F.sort_array(F.transform(same_as_neighbour(s, lambda x: x["text"]),
                                                                    lambda x: x["at"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            bind(places, covered))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(bind(hashes, among))


def text_measures(text: Column) -> Column:
    """Struct of counts and ratios of ``text``; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column, lines: Column) -> Column:
        n = F.size(words).cast("long")
        chars = F.length(F.array_join(words, "")).cast("long")
        symbols = (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long")
        stops = F.size(F.filter(words, lambda w: w.isin(sorted(set(STOP_WORDS)))))
        repeated_lines = (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
        return F.struct(
            n.alias("n_words"), chars.alias("word_chars"), symbols.alias("n_symbols"),
            repeated_lines.alias("n_dup_lines"), _words_in_repeats(words).alias("n_repeat_words"),
            stops.alias("n_stop_words"), F.size(lines).alias("n_lines"))

    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words, lambda w: bind(lines, lambda x: of_words(w, x)))

    def with_ratios(c: Column) -> Column:
        words_or_one, lines_or_one = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["n_lines"], F.lit(1))
        return F.struct(
            *(c[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            (c["n_repeat_words"] / words_or_one).alias("repeat_share"),
            (c["word_chars"] / words_or_one).alias("mean_word_length"),
            (c["n_symbols"] / words_or_one).alias("symbols_per_word"),
            (c["n_stop_words"] / words_or_one).alias("stop_word_share"),
            (c["n_dup_lines"] / lines_or_one).alias("duplicate_line_share"))
    return bind(counts, with_ratios)


def broken_rules(measures: Column, rules: list[Rule]) -> Column:
    """Names of the rules that a struct of measures breaks, in the order of the table."""
    tests = []
    for rule in rules:
        value, wrong = measures[rule.measure], F.lit(False)
        if rule.at_least is not None:
            wrong = wrong | (value < rule.at_least)
        if rule.at_most is not None:
            wrong = wrong | (value > rule.at_most)
        tests.append(F.when(wrong, F.lit(rule.name)))
    return F.array_compact(F.array(*tests))


def check_quality(documents: DataFrame, text: str = "text", base: list[Rule] = BASE_RULES,
                  rules: list[Rule] = RULES) -> DataFrame:
    """Add ``measures``, ``broken_base``, ``broken`` (rule names) and ``kept`` to every document.

    A null or blank text has no words and fails the length rule.  Columns of
    these names that ``documents`` already has are replaced.
    """
    measured = documents.withColumn("measures", text_measures(documents[text]))
    checked = measured.withColumns({"broken_base": broken_rules(F.col("measures"), base),
                                    "broken": broken_rules(F.col("measures"), rules)})
    return checked.withColumn("kept", (F.size("broken_base") == 0) & (F.size("broken") == 0))
