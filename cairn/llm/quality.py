"""Quality rules: base counts and the divergence from a language's usual text.

Each document's histogram of character classes and its histogram of common
words are compared with those of its language by the Jensen-Shannon
distance. The references are summed over all documents of the language. A
document whose distance is above the limit is rejected; too short a text
has no stable histogram, so a guard skips the comparison.

Everything is built from Spark's own functions on arrays, so a document is
judged inside the scan and no text is shuffled.

Defined results: a null or empty text has no words and fails the base
rules; a null or unlisted language is compared with the median of all such
documents, by character classes only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything but space, tab, newline, vertical tab, form feed, return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# The most frequent function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
OTHER = ""

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Words that a text needs before each histogram is compared.
MIN_CLASS_WORDS = 40
MIN_COMMON_WORDS = 200
MAX_CLASS_DISTANCE = 0.2
MAX_COMMON_DISTANCE = 0.23


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside ``use``'s own lambdas."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words covered by windows of ``window`` words that occur twice or more."""
    def covered(hashes: Column) -> Column:
        places = _bind(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                       lambda s: F.sort_array(F.transform(
                           F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)),
                           lambda x: x.i)))
        # Each repeated window adds the words up to the next one's start.
        count = _bind(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(0)

    # A repeat of one word shows as equal slices, so equal hashes stand for equal words.
    starts = F.sequence(F.lit(1), F.size(tokens) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, window)))
    return F.when(F.size(tokens) > window, _bind(hashes, covered)).otherwise(0)


def base_measures(text: Column) -> Column:
    """Struct of the plain counts of one text."""
    filled = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\r\x0b\x0c"))) > 0)
    return _bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(filled, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def class_counts(text: Column) -> Column:
    """Characters by class: white space, capitals, digits, punctuation, symbols, all others."""
    filled = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(filled, F.lit(pattern)).cast("double")
    found = F.array(count("[\\x20\\x09-\\x0D]"), count("\\p{Lu}"), count("[0-9]"),
                    count("[.,;:!?'\"()-]"), count(SYMBOLS))
    return _bind(found, lambda c: F.concat(c, F.array(
        F.length(filled) - F.aggregate(c, F.lit(0.0), lambda total, n: total + n))))


def common_counts(text: Column, common: list[str]) -> Column:
    """Occurrences of each common word, then the number of all other words."""
    listed = lambda w: F.filter(w, lambda x: x.isin(common))
    return _bind(words(F.lower(text)), lambda w: _bind(listed(w), lambda c: F.array(
        *[(F.size(c) - F.size(F.array_remove(c, word))).cast("double") for word in common],
        (F.size(w) - F.size(c)).cast("double"))))


def _by_language(lang: Column, make) -> Column:
    """``make(name)`` of the row's own language, evaluated for that one only."""
    chosen = None
    for name in COMMON_WORDS:
        chosen = (F if chosen is None else chosen).when(lang == name, make(name))
    return chosen.otherwise(make(OTHER))


def language_references(df: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, dict[str, list[float]]]:
    """Usual shares of each histogram, per listed language and for all others together.

    A share is the median over all documents long enough for that histogram,
    so neither broken texts nor very long ones shift it. The result has a
    fixed number of values, however large the corpus is.
    """
    lang_col = F.coalesce(F.col(lang), F.lit(OTHER))
    known = F.when(lang_col.isin(list(COMMON_WORDS)), lang_col).otherwise(F.lit(OTHER))
    shares = lambda c: F.transform(c, lambda x: x / F.greatest(F.aggregate(c, F.lit(0.0), lambda a, y: a + y), F.lit(1.0)))
    n_words = F.size(words(F.col(text)))
    common = _by_language(lang_col, lambda n: common_counts(F.col(text), COMMON_WORDS.get(n, ["-"])))
    counts = df.select(
        known.alias("lang"),
        F.when(n_words >= MIN_CLASS_WORDS, _bind(class_counts(F.col(text)), shares)).alias("classes"),
        F.when(n_words >= MIN_COMMON_WORDS, _bind(common, shares)).alias("common"))
    width = {"classes": 6, "common": 1 + max(map(len, COMMON_WORDS.values()))}
    medians = [F.coalesce(F.percentile_approx(F.get(kind, F.lit(i)), 0.5, 1000), F.lit(0.0)).alias(f"{kind}{i}")
               for kind, n in width.items() for i in range(n)]
    return {row["lang"]: {kind: [row[f"{kind}{i}"] for i in range(n)] for kind, n in width.items()}
            for row in counts.groupBy("lang").agg(*medians).collect()}


def divergence(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a count array and reference shares.

    Null where there is no reference to compare with.
    """
    if not any(reference):
        return F.lit(None).cast("double")
    total = math.fsum(reference) or 1.0
    usual = F.array(*[F.lit(x / total) for x in reference])
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    def distance(c: Column) -> Column:
        size = F.greatest(F.aggregate(c, F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
        terms = F.zip_with(F.transform(c, lambda x: x / size), usual,
                           lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))
    return _bind(counts, distance)


def verdict(references: dict[str, dict[str, list[float]]], text: Column, lang: Column) -> Column:
    """Struct of the base counts, both distances and the verdict for one document."""
    lang = F.coalesce(lang, F.lit(OTHER))
    none = F.lit(None).cast("double")

    def class_distance(name: str) -> Column:
        return divergence(class_counts(text), references[name]["classes"]) if name in references else none

    def common_distance(name: str) -> Column:
        if name == OTHER or name not in references:
            return none
        common = COMMON_WORDS[name]
        return divergence(common_counts(text, common), references[name]["common"][:len(common) + 1])

    def judged(m: Column) -> Column:
        failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
        distances = F.struct(
            F.when(m.n_words >= MIN_CLASS_WORDS, _by_language(lang, class_distance)).alias("classes"),
            F.when(m.n_words >= MIN_COMMON_WORDS, _by_language(lang, common_distance)).alias("common"))
        usual = lambda d: ((F.coalesce(d.classes, F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                           & (F.coalesce(d.common, F.lit(0.0)) <= MAX_COMMON_DISTANCE))
        return _bind(distances, lambda d: F.struct(
            *[m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"), (~failed & usual(d)).alias("kept"),
            d.classes.alias("class_distance"), d.common.alias("common_distance")))
    return _bind(base_measures(text), judged)
