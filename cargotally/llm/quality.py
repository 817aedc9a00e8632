"""Quality rules: counts of each text, and how far its characters and common words lie from
what is usual in its language."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import SPACE_CLASS, WORD_PATTERN, bound, characters_in, corpus_table, stored

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

#: Frequent function words of each language, whose shares are compared.
COMMON_WORDS = {
    "de": ("der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein"),
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "this"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por", "con", "una", "su", "para"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"),
}
#: Lower-case letters and white space, which make up most of a text.
PLAIN_CHARACTERS = r"[\p{Ll}\x20\x09-\x0D]+"
#: Patterns of the other character classes; what fits none of them is a class of its own.
CHARACTER_CLASSES = (r"\p{Lu}+", r"\p{Nd}+", r"[.,;:!?'\"()-]+", r"[#*$%&|<>=+/\\@_~^{}\[\]]+")

#: Texts shorter than this are too short for a histogram to say much.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 100
#: Largest Jensen-Shannon distances (0 to 1) of a text that is kept.
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.27


def words_of(text: Column) -> Column:
    """The words of a text column in order (NULL: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), "")


def window_hashes(words: Column, window: int = WINDOW_WORDS) -> Column:
    """A hash of each run of ``window`` words (a power of two), joined from halves."""

    def joined(hashes: Column, size: int) -> Column:
        return bound(hashes, lambda h: F.zip_with(h, F.slice(h, size + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes, size = F.transform(words, lambda w: F.xxhash64(w)), 1
    while size < window:
        hashes, size = joined(hashes, size), 2 * size
    return F.slice(hashes, 1, F.greatest(F.size(words) - (window - 1), F.lit(0)))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        # Sorted with their positions, equal windows are neighbours.
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = bound(by_hash, lambda x: F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
        places = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, F.isnotnull))))
        steps = bound(places, lambda x: F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bound(window_hashes(words, window), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def base_counts(text: Column, words: Column, marks: Column) -> dict[str, Column]:
    """The counts that the base rules use, each a long.  ``marks``: the text without its plain
    characters."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": characters_in(marks, "[#*$%&|<>]+"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return {name: value.cast("long") for name, value in counts.items()}


def character_histogram(n_chars: Column, marks: Column) -> Column:
    """Shares of the character classes in a text of ``n_chars`` characters: the plain ones,
    those of ``CHARACTER_CLASSES``, and the rest."""
    counts = F.array(n_chars - F.length(marks), *(characters_in(marks, c) for c in CHARACTER_CLASSES))
    rest = lambda found: n_chars - F.aggregate(found, F.lit(0), lambda a, b: a + b)
    return F.transform(bound(counts, lambda c: F.concat(c, F.array(rest(c)))), lambda n: n / n_chars)


def common_word_histogram(words: Column, lang: Column) -> Column:
    """Shares of the common words of the row's language among all its words, and of the rest;
    one share of 1 for a language without a list.  Words in capitals count as others."""

    def shares(listed: tuple[str, ...]) -> Column:
        found = F.transform(F.filter(words, lambda w: w.isin(*listed, *(w.capitalize() for w in listed))), F.lower)
        counts = bound(found, lambda f: F.array(*(F.size(f) - F.size(F.array_remove(f, w)) for w in listed), F.size(words) - F.size(f)))
        return F.transform(counts, lambda n: n / F.size(words))

    histogram = F.array(F.lit(1.0))
    for name, listed in COMMON_WORDS.items():
        histogram = F.when(lang == name, shares(listed)).otherwise(histogram)
    return histogram


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of one length."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """``of_lang, usual_characters, usual_words``: the mean histograms of all documents that
    have them, for each language, and one row (NULL) for documents without one.

    Each document counts alike, so that no long one sets what is usual.
    """
    mean = lambda name, length: F.filter(F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(length))), F.isnotnull)
    longest = max(map(len, COMMON_WORDS.values())) + 1
    usual = (mean("characters", len(CHARACTER_CLASSES) + 2).alias("usual_characters"), mean("common", longest).alias("usual_words"))
    return measured.groupBy(F.col("lang").alias("of_lang")).agg(*usual)


def judged(docs: DataFrame, keep: Sequence[str] = ("*",)) -> DataFrame:
    """``row`` (a struct of the columns ``keep`` of ``docs``) with the base counts,
    ``base_failed``, the two distances and ``kept``.

    The base rules reject texts of fewer than 20 words, and those with over 30 % of their
    words in repeated windows.  Of the others, a text is rejected if its histogram of
    character classes or of common words lies too far from its language's.  Texts too short
    for a comparison pass it, with a NULL distance.  NULL texts count as empty.  Languages
    without a word list are compared by characters only, and so are documents whose ``lang``
    is NULL, with each other.
    """
    text, words, marks = F.col("text"), F.col("words"), F.col("marks")
    split = docs.select(
        F.struct(*keep).alias("row"), docs["text"], docs["lang"], words_of(docs["text"]).alias("words"),
        F.regexp_replace(F.coalesce(docs["text"], F.lit("")), PLAIN_CHARACTERS, "").alias("marks"),
    )
    measured = split.select(
        "row",
        "lang",
        *(value.alias(name) for name, value in base_counts(text, words, marks).items()),
        F.when(F.length(text) >= MIN_CHARS_COMPARED, character_histogram(F.length(text), marks)).alias("characters"),
        F.when(F.size(words) >= MIN_WORDS_COMPARED, common_word_histogram(words, F.col("lang"))).alias("common"),
    )
    # Texts are read twice, for the references and for the verdict: a copy of them between the two
    # would take most of the input's size on disk.  Stored, the references have a known size: few
    # are sent to every task, many are not.
    references = stored(language_references(measured), "language-references")
    compared = measured.join(references, F.col("lang").eqNullSafe(F.col("of_lang")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = (F.coalesce("character_distance", F.lit(0.0)) > MAX_CHARACTER_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    distances = {"character_distance": ("characters", "usual_characters"), "word_distance": ("common", "usual_words")}
    judged = compared.withColumns({name: jensen_shannon(F.col(own), F.col(usual)) for name, (own, usual) in distances.items()})
    # One value, not two conditions: Spark would test the first on the texts, counting their words again.
    kept = F.when(failed | far, F.lit(False)).otherwise(True)
    return judged.select("row", *BASE_COUNTS, failed.alias("base_failed"), kept.alias("kept"), *distances)


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep."""
    return judged(docs).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    found = judged(corpus_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", *(c for c in found.columns if c != "row"))
