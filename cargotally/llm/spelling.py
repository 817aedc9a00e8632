"""Spelling variants: words one edit apart, and the frequent form behind each rare one.

Two words are one edit apart exactly if their common prefix and common suffix together
reach the longer word's length minus one.  So they share the first half of the longer
word's length as a prefix, or the rest of it as a suffix.  Words that share either are
laid out as matrices of code points, and blocks of these are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table, stored

#: Latin letters; a word is a run of them that no other letter of the range extends.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_TIMES = 2
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 10
#: One occurrence in so many loses a letter.
DAMAGED = 31
#: Characters in a block of words, on average; fuller groups are split.
BLOCK_CHARS = 16384
#: Pairs of words compared at a time.
PAIRS_AT_ONCE = 1 << 20

LINKS = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def damaged(doc_id: Column, run: Column, every: int = DAMAGED) -> Column:
    """``run`` as a careless typist would leave it: by checksum of the document's id and the
    run, one in ``every`` loses the letter that the checksum points at."""
    draw = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run))
    at = (draw % F.length(run)).cast("int")
    return F.when(draw % every == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def corpus_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES) -> DataFrame:
    """``word, n``: the runs of Latin letters in all texts, only A-Z lower-cased, some of them
    ``damaged``, with their numbers of occurrences.  Shorter and rarer ones are left out."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    found = docs.select(docs["doc_id"], F.explode(runs).alias("run"))
    lowered = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = found.select("doc_id", lowered.alias("run")).select(damaged(F.col("doc_id"), F.col("run")).alias("word"))
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_times)


def _shared_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading rows two matrices (place, word) share, for each pair of columns."""
    alive = np.ones((a.shape[1], b.shape[1]), dtype=bool)
    shared = np.zeros(alive.shape, dtype=np.int8 if len(a) < 64 else np.int32)
    for x, y in zip(a, b, strict=True):
        alive &= x[:, None] == y[None, :]
        shared += alive
    return shared


class Block:
    """Words of one or two neighbouring lengths, the most frequent first (ties: in code-point
    order), as code points from the front and from the back."""

    def __init__(self, words: list[tuple[int, str]], length: int):
        words = sorted(words, key=lambda x: (-x[0], x[1]))
        self.words, self.counts = [w for _, w in words], np.array([n for n, _ in words], dtype=np.int64)
        codes = lambda texts: np.ascontiguousarray(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(-1, length).T)
        self.front = codes(w.ljust(length, "\0") for w in self.words)
        self.back = codes(w.rjust(length, "\0") for w in self.words)[::-1]
        self.full = np.array([len(w) == length for w in self.words], dtype=bool)


def near_words(a: Block, b: Block, rows: slice, by_prefix: bool) -> np.ndarray:
    """For each word of ``a`` in ``rows`` and each of ``b``: whether the longer has the blocks'
    length and one edit parts them.  Pairs that share half of it as a prefix are found among
    words with that prefix, all others among words with the same suffix."""
    length = len(a.front)
    prefix = _shared_length(a.front[:, rows], b.front)
    near = prefix + _shared_length(a.back[:, rows], b.back) >= length - 1
    near &= (prefix < length) & ((prefix >= length // 2) == by_prefix)
    return near & (a.full[rows, None] | b.full[None, :])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each group: how many near words the group holds, and the most frequent."""
    for batch in batches:
        found: list[list] = [[], [], [], []]

        def add(block: Block, sums: np.ndarray, best: np.ndarray, others: Block) -> None:
            at = np.flatnonzero(sums)
            found[0].extend(block.words[i] for i in at)
            found[1].extend(sums[at].tolist())
            found[2].extend(others.counts[best[at]].tolist())
            found[3].extend(others.words[i] for i in best[at])

        members = batch["members"].flatten()
        parts, ns, words = (members.field(c).to_pylist() for c in ("part", "n", "word"))
        end = 0
        for length, by_prefix, low, high, size in zip(*(c.to_pylist() for c in (*(batch[c] for c in ("length", "by_prefix", "low", "high")), pc.list_value_length(batch["members"]))), strict=True):
            start, end, one = end, end + size, low == high
            rows = list(zip(parts[start:end], ns[start:end], words[start:end], strict=True))
            a = Block([(n, w) for part, n, w in rows if part == low], length)
            b = a if one else Block([(n, w) for part, n, w in rows if part != low], length)
            if not a.words or not b.words:
                continue
            step = max(PAIRS_AT_ONCE // len(b.words), 1)
            sums, best = np.zeros(len(b.words), dtype=np.int64), np.full(len(b.words), -1)
            for at in range(0, len(a.words), step):
                near = near_words(a, b, slice(at, at + step), by_prefix)
                own = np.zeros(len(a.words), dtype=np.int64)
                own[at : at + step] = near.sum(axis=1)
                first = np.zeros(len(a.words), dtype=np.int64)
                first[at : at + step] = near.argmax(axis=1)
                add(a, own, first, b)
                if not one:
                    sums += near.sum(axis=0)
                    best = np.where((best < 0) & near.any(axis=0), near.argmax(axis=0) + at, best)
            if not one:
                add(b, sums, best, a)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, LINKS, strict=True)], schema=LINKS)


def near_word_counts(words: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``word, n_near, best_n, best`` for each word of ``words`` (distinct ``word``, and ``n``) that
    has any word one edit away: how many, and the one with the largest ``n`` (ties: smallest
    in code-point order) with that number."""
    word = F.col("word")
    # A word meets longer ones among the words of their length, equally long ones among its own.
    sized = words.select("word", "n", F.explode(F.array(F.length(word), F.length(word) + 1)).alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    keys = F.array(
        F.struct(F.lit(True).alias("by_prefix"), F.xxhash64(F.substring(word, F.lit(1), half)).alias("key")),
        F.struct(F.lit(False).alias("by_prefix"), F.xxhash64(F.right(word, F.col("length") - half)).alias("key")),
    )
    group = ["length", "by_prefix", "key"]
    entries = sized.select("word", "n", "length", F.explode(keys).alias("of")).select("length", "of.by_prefix", "of.key", "n", "word")
    parts = F.ceil(F.count("*") * F.col("length") / block_chars).cast("int")
    shared = entries.groupBy(group).agg(parts.alias("parts"), F.count("*").alias("size")).where("size > 1").drop("size")
    dealt = entries.join(shared, group).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    # Each part of a group meets itself and every other part once.
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = met.groupBy(*group, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")).agg(F.collect_list(F.struct("part", "n", "word")).alias("members"))
    links = blocks.mapInArrow(_compare, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("first")
    return links.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("first.rank")).alias("best_n"), "first.best")


def form_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the end of each chain of forms.  A form is more frequent
    than its word, so chains end.  Each round doubles how far a word sees."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word``, and how
    often it occurs, ``n``).

    Words are near if one inserted, deleted or replaced code point parts them.  A word's form
    is its near word with the largest ``n``, if that is at least ``form_ratio`` times its own;
    else ``form`` and ``form_n`` are NULL.  ``root`` ends the chain of forms, the word itself if
    it has none.
    """
    words = stored(words.select("word", "n"), "words")
    near = words.join(near_word_counts(words), "word", "left")
    is_form = F.col("best_n") >= form_ratio * F.col("n")
    judged = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"))
    judged = stored(judged, "word-forms")
    roots = form_roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the longer words of all documents, with typing errors added.

    NULL texts and texts without Latin letters give no word.  Rows that the table holds twice
    count twice; an empty table gives no rows.
    """
    return spelling_variants(corpus_words(corpus_table(spark, tables_dir, "documents")))
