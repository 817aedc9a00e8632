"""Repeated and nearly repeated lines, by an edit-distance join over segments.

If a line comes from another by at most ``k`` edits, one of ``k + 1`` segments of the
shorter one is unchanged in the longer, at most ``k`` places away.  Lines are indexed by
their segments; each line looks up the substrings that can match for its length.  Only
pairs that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import WORD_PATTERN, bound, corpus_table, row_hash, stored
from cargotally.llm.components import component_roots

MAX_EDITS = 2
#: Shorter lines (in characters) repeat others only exactly: two edits make other words of them,
#: and segments of under four characters are shared by chance.
MIN_CHARS = 12
#: Characters whose numbers in the first ``HEAD`` characters are compared before the lines are.
COUNTED = "abcdefghiklmnoprstuvwy0123456789"
HEAD = 512
#: Characters after the first difference by which most dissimilar lines are told apart.
OPENING = 16
#: Most bits that tell documents without repeated lines from others: every task gets them.
MOST_MARKS = 1 << 25


def _from_first_difference(a: Column, b: Column) -> Column:
    """``a`` and ``b`` as arrays of characters, without a start that they share.

    Its length is found by halving steps.  A shared start longer than the steps reach stays
    in part, which changes no distance.
    """
    steps = F.array(*(F.lit(1 << i) for i in range(15, -1, -1)))
    alike = lambda at, step: F.substring(a, at + 1, step) == F.substring(b, at + 1, step)
    shared = F.aggregate(steps, F.lit(0), lambda at, step: F.when(alike(at, step), at + step).otherwise(at))
    rest = lambda text, at: F.array_remove(F.split(F.substring(text, at + 1, F.length(text)), ""), "")
    return bound(shared, lambda at: F.struct(rest(a, at).alias("a"), rest(b, at).alias("b")))


def within_edits(a: Column, b: Column, max_edits: int = MAX_EDITS) -> Column:
    """Whether ``b`` comes from ``a`` by at most ``max_edits`` insertions, deletions and
    substitutions of characters.

    Only the diagonals within ``max_edits`` of the main one matter.  Level ``e`` holds a bit
    for each: set if the texts read so far are ``e`` or fewer edits apart there.  One step
    moves all diagonals by a character of ``a``.  Texts that are too far apart soon after
    their first difference are not read further.
    """
    k, every = max_edits, (1 << (2 * max_edits + 1)) - 1
    names = [f"e{e}" for e in range(k + 1)]

    def step(others: Column):
        def of(state: Column, item: Column) -> Column:
            same = F.lit(0)
            for d in range(-k, k + 1):
                same = same + F.when(F.get(others, item["at"] + d) == item["char"], F.lit(1 << (d + k))).otherwise(0)
            levels = [state["e0"].bitwiseAND(same)]
            for e in range(1, k + 1):
                before = state[names[e - 1]]
                kept = state[names[e]].bitwiseAND(same)
                removed, added = F.shiftright(before, 1), F.shiftleft(levels[-1], 1).bitwiseAND(F.lit(every))
                levels.append(kept.bitwiseOR(before).bitwiseOR(removed).bitwiseOR(added))
            return F.struct(*(level.alias(name) for level, name in zip(levels, names, strict=True)))

        return of

    start = F.struct(*(F.lit(((1 << (e + 1)) - 1) << k).alias(name) for e, name in enumerate(names)))

    def reached(characters: Column, others: Column) -> Column:
        items = F.transform(characters, lambda c, i: F.struct(c.alias("char"), i.alias("at")))
        return F.aggregate(items, start, step(others), lambda state: state[names[-1]])

    apart = F.length(b) - F.length(a)
    ends = F.element_at(F.array(*(F.lit(1 << d) for d in range(2 * k + 1))), apart + k + 1)
    alive = lambda x: reached(F.slice(x["a"], 1, OPENING), x["b"]) != 0
    similar = lambda x: F.when(alive(x), reached(x["a"], x["b"]).bitwiseAND(ends) != 0).otherwise(False)
    return F.when(F.abs(apart) > k, F.lit(False)).otherwise(bound(_from_first_difference(a, b), similar))


def _segment(length: Column, number: int, count: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment of a line of ``length`` characters."""
    start = F.floor(length * number / count).cast("int")
    return start, F.floor(length * (number + 1) / count).cast("int") - start


def _key(line: Column, length: Column, number: int, count: int, shift: int) -> Column:
    start, size = _segment(length, number, count)
    return F.xxhash64(length, F.lit(number), F.substring(line, start + shift + 1, size))


def index_keys(line: Column, max_edits: int = MAX_EDITS) -> Column:
    """One key for each segment of a line."""
    return F.array(*(_key(line, F.length(line), i, max_edits + 1, 0) for i in range(max_edits + 1)))


def probe_keys(line: Column, max_edits: int = MAX_EDITS) -> Column:
    """The segment keys that a line at most ``max_edits`` longer, or equally long, can meet, besides
    those it has itself in the index.

    Before segment ``i`` there are at most ``i`` edits, after it at most ``max_edits - i``,
    or an earlier or later segment matches too.
    """
    keys = []
    for longer in range(max_edits + 1):
        length = F.length(line) - longer
        for i in range(max_edits + 1):
            low = max(-i, longer - (max_edits - i))
            high = min(i, longer + max_edits - i)
            keys += [_key(line, length, i, max_edits + 1, shift) for shift in range(low, high + 1) if longer or shift]
    return F.array(*keys)


def letter_counts(line: Column) -> Column:
    """How often each counted character is in a line, modulo 4, as a long.

    A number takes two bits, of which exactly one changes when it grows or falls by one.
    """
    counts = F.lit(0).cast("long")
    for i, letter in enumerate(COUNTED):
        number = ((F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))) % 4).cast("long")
        counts = counts.bitwiseOR(F.shiftleft(number.bitwiseXOR(F.shiftright(number, 1)), 2 * i))
    return counts


def counts_within(a: Column, b: Column, max_edits: int) -> Column:
    """Whether ``max_edits`` can lie between lines with these letter counts: an edit changes two
    numbers by one at most.  That holds for the start of a line too, where a character that comes
    in pushes another out."""
    return F.bit_count(a.bitwiseXOR(b)) <= 2 * max_edits


def line_keys(line: Column, max_edits: int = MAX_EDITS) -> Column:
    """What the search for similar lines needs of a line in place of its text."""
    return F.struct(index_keys(line, max_edits).alias("index"), probe_keys(line, max_edits).alias("probes"), letter_counts(F.substring(line, 1, HEAD)).alias("letters"))


def candidate_pairs(keyed: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(line_id, other_id)``: pairs of lines that share a segment and nearly all letters; ``keyed`` has
    distinct ``line_id`` and the ``line_keys`` of each as ``keys``."""

    def entries(keys: str, *names: str) -> DataFrame:
        return keyed.select(F.explode(f"keys.{keys}").alias("key"), "line_id", "keys.letters").toDF("key", *names)

    def met(keys: str) -> DataFrame:
        near = (F.col("one_id") != F.col("other_id")) & counts_within(F.col("one_letters"), F.col("other_letters"), max_edits)
        found = entries(keys, "one_id", "one_letters").join(entries("index", "other_id", "other_letters"), "key").where(near)
        return found.select(F.greatest("one_id", "other_id").alias("line_id"), F.least("one_id", "other_id").alias("other_id"))

    # Both joins read the index as it was moved once.
    return met("probes").union(met("index")).distinct()


def verified_pairs(pairs: DataFrame, texts: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The ``pairs`` whose lines are within ``max_edits``; ``texts`` has ``line_id`` and ``line``."""
    found = pairs.join(texts.select("line_id", "line"), "line_id").join(texts.select(F.col("line_id").alias("other_id"), F.col("line").alias("other")), "other_id")
    return found.where(within_edits(F.col("line"), F.col("other"), max_edits)).select("line_id", "other_id")


def similar_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(line_id, other_id)`` for all pairs of different lines within ``max_edits``; ``lines``
    has distinct ``line_id`` and ``line``."""
    return verified_pairs(candidate_pairs(lines.select("line_id", line_keys(F.col("line"), max_edits).alias("keys")), max_edits), lines, max_edits)


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, row_hash, repeated``: for documents that have any, the numbers (from 0) of the
    lines that repeat an earlier one, exactly or within ``max_edits``.

    The first of each class of similar lines stays, by doc_id (NULL last) and place.  Lines
    under ``min_chars`` characters are similar to equal ones only; blank lines part paragraphs
    and never count.  Rows equal in all columns lose the same lines.

    Lines are sorted out by hashes and keys; only those with a candidate are moved as text.
    """
    split = docs.select(docs["doc_id"], row_hash(docs).alias("row_hash"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    lines = split.where(F.col("line").rlike(WORD_PATTERN)).withColumn("line_id", F.xxhash64("line"))
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash", "at")
    # Short lines get keys too, dropped below: under a condition, Spark would compute what the keys
    # have in common again for each.
    keyed = lines.select("line_id", place.alias("place"), line_keys(F.col("line"), max_edits).alias("keys"), (F.length("line") >= min_chars).alias("long"))
    keys = F.when(F.first("long"), F.first("keys"))
    distinct = stored(keyed.groupBy("line_id").agg(keys.alias("keys"), F.min("place").alias("first"), F.count("*").alias("times")), "distinct-lines")
    # Written once, the candidates have a known size, by which Spark picks the join.
    pairs = stored(candidate_pairs(distinct.where("keys is not null").select("line_id", "keys"), max_edits), "line-candidates")
    wanted = stored(pairs.select(F.explode(F.array("line_id", "other_id")).alias("line_id")).distinct(), "lines-to-compare")
    texts = stored(lines.select("line_id", "line").join(wanted, "line_id", "left_semi").groupBy("line_id").agg(F.first("line").alias("line")), "compared-lines")
    roots = component_roots(verified_pairs(pairs, texts, max_edits)).toDF("line_id", "root")
    classes = distinct.select("line_id", "first", "times").join(roots, "line_id", "left").withColumn("root", F.coalesce("root", "line_id"))
    classes = stored(classes, "line-classes")
    kept = classes.groupBy("root").agg(F.min("first").alias("kept"), F.sum("times").alias("all_times")).where("all_times > 1")
    repeats = stored(classes.join(kept, "root").select("line_id", "kept"), "repeated-lines")
    places = lines.select("line_id", place.alias("place")).join(repeats, "line_id").where("place > kept")
    return places.groupBy("place.doc_id", "place.row_hash").agg(F.sort_array(F.collect_set("place.at")).alias("repeated"))


def with_marks(rows: DataFrame, hashes: DataFrame, most_marks: int = MOST_MARKS) -> DataFrame:
    """``rows`` with ``marked``, which is false only where ``row_hash`` is not among ``hashes``.

    Each hash sets one bit of at least eight for each hash, up to ``most_marks``; few other rows
    meet one that is set.  The bits are small enough to send to all tasks, as the hashes are not.
    """
    marks = F.lit(min(max(8 * hashes.count(), 64), most_marks)).cast("long")
    place = F.pmod("row_hash", marks)
    one = F.expr("shiftleft(1L, cast(place % 64 as int))")
    bits = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    met = rows.join(F.broadcast(bits), F.shiftright(place, 6) == F.col("_word"), "left")
    marked = F.coalesce(F.getbit("_bits", (place % 64).cast("int")) == 1, F.lit(False))
    return met.select(*rows.columns, marked.alias("marked"))


def without_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; a document may keep an empty text.

    Only documents that may have such lines are moved to meet the list of them.
    """
    repeats = stored(repeated_lines(docs, max_edits, min_chars), "repeats-of-documents").toDF("of_doc", "of_row", "repeated")
    rows = docs.select(F.struct("*").alias("row"), row_hash(docs).alias("row_hash"))
    rows = with_marks(rows, repeats.select(F.col("of_row").alias("row_hash")))
    same = F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & (F.col("row_hash") == F.col("of_row"))
    joined = rows.where("marked").join(repeats, same, "left")

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.isnull("repeated"), F.col("row.text")).otherwise(bound(F.split("row.text", "\n", -1), left))
    cleaned = joined.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
    return cleaned.union(rows.where("not marked").select(*(F.col(f"row.`{c}`") for c in docs.columns)))


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of its lines and which of them repeat earlier ones."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeated_lines(docs).toDF("of_doc", "of_row", "repeated")
    rows = docs.select("doc_id", row_hash(docs).alias("row_hash"), F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("row_hash") == F.col("of_row")), "left")
    return joined.select("doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines"))
