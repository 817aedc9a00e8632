"""What each quality filter removes, alone and in every order with the others.

Each document is reduced to the set of filters that it fails.  Counts of these sets say
what any order of the filters removes at each step, without running it.
"""

from __future__ import annotations

import re
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table, stored

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "#$%&*|"
#: Filters on single texts, in the order of their bits, and the one on repeated texts.
TEXT_FILTERS = "ABCD"
REPEATED = "E"
#: Copies of a text that one task compares, on average; larger groups are split.
COPIES_AT_ONCE = 1000


def text_failures(text: str) -> int:
    """The filters that a text fails, as bits: A (1) too few words, B (2) too few of them
    distinct, C (4) too many capitals A-Z, D (8) a symbol."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text),
        re.search(f"[{re.escape(SYMBOLS)}]", text) is not None,
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def repeats_of_earlier(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``doc_id, text, text_hash`` and others) whose text equals that of a
    row with a smaller doc_id.  ``hashes`` has the ``text_hash`` of every row.

    Only texts whose hash occurs more than once are moved.  They are compared whole, with the
    first row that has the text.  Large groups of copies are dealt over several tasks.
    """
    shares = F.ceil(F.count("*") / COPIES_AT_ONCE).cast("int")
    # Written once, the table has a known size, by which Spark picks the join.
    several = stored(hashes.groupBy("text_hash").agg(shares.alias("shares"), F.count("*").alias("times")).where("times > 1").drop("times"), "repeated-hashes")
    copies = texts.join(several, "text_hash").withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares").cast("int"))
    first = copies.groupBy("text_hash", "text", "shares").agg(F.min("doc_id").alias("first_id"))
    first = first.select("text_hash", "text", "first_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    a, b = copies.alias("a"), first.alias("b")
    same = (F.col("a.text_hash") == F.col("b.text_hash")) & (F.col("a.share") == F.col("b.share")) & (F.col("a.text") == F.col("b.text"))
    return a.join(b, same & (F.col("b.first_id") < F.col("a.doc_id")), "left_semi")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails, times``: the filters that each document fails, as letters in order
    (``ABCD`` as in ``text_failures``, ``E`` for texts that a smaller doc_id has too).

    ``part`` is the language, an empty text if NULL.  NULL texts count as empty.  ``times`` is the
    number of rows that are equal in id, text and language.
    """

    @F.pandas_udf("int")
    def failures_of(texts: pd.Series) -> pd.Series:
        return texts.map(text_failures)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(docs["doc_id"], F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    alone = stored(rows.select("doc_id", "part", "text_hash", failures_of("text").alias("bits")), "text-failures")
    repeated = repeats_of_earlier(rows, alone.select("text_hash")).select("doc_id", "part", "text_hash", F.lit(1 << len(TEXT_FILTERS)).alias("bits"))
    marks = alone.withColumn("own", F.lit(1)).union(repeated.withColumn("own", F.lit(0)))
    joined = marks.groupBy("doc_id", "part", "text_hash").agg(F.bit_or("bits").alias("bits"), F.sum("own").alias("times"))
    letters = F.concat(*(F.when(F.getbit("bits", F.lit(i)) == 1, letter).otherwise("") for i, letter in enumerate(TEXT_FILTERS + REPEATED)))
    return joined.select("doc_id", "part", letters.alias("fails"), "times")


def interaction_counts(failed: DataFrame, filters: str) -> DataFrame:
    """Counts for every order of ``filters`` and each step of it, from how many documents fail
    which of them.

    ``failed`` has ``part``, ``fails`` (letters) and the numbers of such documents: ``docs``, ``good``
    and ``toxic``.  Per ``part, filter_order, step``: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but gone before), ``unique_fails`` (failing no other
    filter), ``good_lost``, ``toxic_lost``, and ``shapley``: what its filter removes in all orders
    together.
    """
    orders = F.explode(F.array(*(F.lit("".join(o)) for o in permutations(filters))))
    steps = failed.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    # The step of an order that removes a document is the first whose filter it fails.
    failing = F.transform(F.split("fails", ""), lambda letter: F.when(letter != "", F.instr("filter_order", letter)))
    gone = F.coalesce(F.array_min(failing), F.lit(len(filters) + 1))
    steps = steps.select("*", gone.alias("gone"), F.contains("fails", own).alias("fails_own"), (F.col("fails") == own).alias("only_own"))
    count = lambda which, number="docs": F.sum(F.when(which, F.col(number)).otherwise(0)).cast("long")
    removed, step = F.col("gone") == F.col("step"), F.col("step")
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    firsts = F.expr(f"docs * {factorial(len(filters))} div length(fails)")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(F.col("gone") > step).alias("kept"),
        count(removed).alias("removed"),
        count(F.col("fails_own") & (F.col("gone") < step)).alias("redundant"),
        count(F.col("only_own")).alias("unique_fails"),
        count(removed, "good").alias("good_lost"),
        count(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(F.col("fails_own"), firsts).otherwise(0)).cast("long").alias("shapley"),
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interaction_counts`` of the five filters over ``docs``, for each language.

    ``labels`` has ``doc_id, quality, toxic``; a document counts as good or toxic if any of its
    labels is 1.  An empty table has no languages and gives no rows.
    """
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    labelled = failed_filters(docs).join(judged, "doc_id", "left")
    sums = [F.sum(F.col("times") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    sets = labelled.groupBy("part", "fails").agg(F.sum("times").alias("docs"), *sums)
    return interaction_counts(sets, TEXT_FILTERS + REPEATED)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters' removals over all documents, in all orders."""
    return filter_audit(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))
