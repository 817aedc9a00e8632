"""Mixing sources to target weights: how often each document enters the training mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table, size_in_words, stored
from cargotally.operators.ordering import global_row_number

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MAX_REPEATS = 3
SEED = 42
#: Draws that a source chooses from.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    The targets share the total size by weight.  A target stops at ``max_repeats`` times its
    source's size, and what is over is shared again by weight among the other sources, until
    no target is above its limit.  Sources take the weights in code-point order, NULL last.
    A source without words has target 0.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ranked = global_row_number(totals, [F.isnull("source"), F.col("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int") + 1)
    limit = F.col("source_size") * float(max_repeats)
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"), limit.alias("limit")), "source-weights")
    full = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        over = F.col("limit") < F.col("weight") * share if capped >= 0 else F.lit(False)
        held, free, count = ranked.agg(
            F.sum(F.when(over, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
            F.count(F.when(over, 1)),
        ).first()
        if count == capped or not free:
            break
        share, capped = (full - held) / free, count
    return ranked.select("source", "source_size", F.least("limit", F.col("weight") * share).alias("target"))


def _copies(key: Column, draw: Column, seed: int) -> Column:
    """How often a document is taken at its source's ``rate``: the whole part of it, and once more
    with the probability of the rest."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, key), 11) / float(1 << 53)
    return F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")


def source_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED, draws: int = DRAWS) -> DataFrame:
    """``of_source, source_size, target, rate, draw`` from rows of ``source, size, key``: how often a
    source's documents are taken, and which of ``draws`` draws by their keys comes nearest to its
    target.  Sources of few documents would miss it widely by a single draw."""
    # Written once, the per-source table has a known size, by which Spark picks the join.
    targets = stored(source_targets(sizes.select("source", "size"), weights, max_repeats), "source-targets").withColumnRenamed("source", "of_source")
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    drawn = sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
    taken = [F.sum(F.col("size") * _copies(F.col("key"), F.lit(i), seed)).alias(f"taken{i}") for i in range(draws)]
    summed = drawn.groupBy("of_source", "source_size", "target", "rate").agg(*taken)
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), F.lit(i).alias("draw")) for i in range(draws))))
    return stored(summed.select("of_source", "source_size", "target", "rate", nearest["draw"].alias("draw")), "source-rates")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``row`` (a struct of the columns of ``docs``), ``size``, ``source_size``, ``target`` and
    ``copies``: how often the mix takes the document.

    A source's repetition rate is its target over its size.  Each document is taken as often
    as the whole part of the rate says, and once more with the probability of the rest.  The
    draw depends on the seed and on the document's id and text only, so reruns agree, and rows
    equal in both are taken equally often.  NULL texts have size 0; an empty table gives no rows.
    """
    measured = docs.select(F.struct("*").alias("row"), docs["source"], size_in_words(docs["text"]).alias("size"), F.xxhash64(docs["doc_id"], docs["text"]).alias("key"))
    rates = source_rates(stored(measured.select("source", "size", "key"), "document-sizes"), weights, max_repeats, seed)
    joined = measured.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("row", "size", "source_size", "target", _copies(F.col("key"), F.col("draw"), seed).alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated or left out as ``with_copies`` says."""
    taken = with_copies(docs, weights, max_repeats, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words the mix takes."""
    rows = with_copies(corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return rows.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
