"""Near-duplicate documents by SimHash: fingerprints within a few bits are linked.

Every pair of distinct fingerprints that could be close is compared exactly, tile by
tile.  A tile holds the fingerprints with equal numbers of set bits in each slice of the
64 bits.  Two fingerprints differ in at least as many bits as these numbers differ, so
tile pairs whose numbers differ by more than the radius are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table, row_hash, stored
from cargotally.llm.components import component_roots, spanning_links

SHINGLE_WORDS = 3
MAX_BITS = 3
SLICES = 3
#: Fingerprints in a tile, on average; fuller tiles are split.
TILE_ROWS = 2048
#: Shingles whose bits are counted at a time, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 65536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is set if it is set in more than
    half of the hashes of the word shingles.  Texts shorter than a shingle count as one
    shingle; texts without a word give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True))
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        part = [digest(joined[a:b], 42) for a, b in spans[at : at + SHINGLES_AT_ONCE]]
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<i8")[0])


def fingerprints_of(shingle_words: int = SHINGLE_WORDS):
    """A column function giving the fingerprint of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of


def _bit_counts(value: Column, slices: int) -> list[Column]:
    """Set bits in each of ``slices`` nearly equal slices of a 64-bit column."""
    edges = [64 * i // slices for i in range(slices + 1)]
    return [
        F.bit_count(F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)))
        for a, b in zip(edges, edges[1:], strict=False)
    ]


def _close_pairs(max_bits: int):
    """Compares the two tiles of each row; gives links that connect all close fingerprints."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lefts, rights = [], []
            for a, b in zip(batch["left_values"], batch["right_values"], strict=True):
                a, b = np.asarray(a, dtype=np.int64), np.asarray(b, dtype=np.int64)
                found = []
                for at in range(0, len(a), 256):
                    apart = np.bitwise_count((a[at : at + 256, None] ^ b[None, :]).view(np.uint64))
                    i, j = np.nonzero(apart <= max_bits)
                    found.append(spanning_links(a[at + i], b[j]))
                left, right = spanning_links(*(np.concatenate(x) for x in zip(*found, strict=True)))
                lefts.append(left)
                rights.append(right)
            yield pd.DataFrame({"node": np.concatenate(lefts), "other": np.concatenate(rights)})

    return compare


def close_fingerprints(values: DataFrame, max_bits: int = MAX_BITS, slices: int = SLICES, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(node, other)`` connecting all fingerprints within ``max_bits`` of each other.

    ``values`` has one long column of distinct fingerprints.  Only links needed to connect
    them are returned, not all pairs.
    """
    value = F.col(values.columns[0])
    keyed = values.select(value.alias("value"), F.array(*_bit_counts(value, slices)).alias("tile"))
    # At most (64 / slices + 1) ** slices rows, whatever the number of documents.
    parts = keyed.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    tiles = stored(
        keyed.join(F.broadcast(parts), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("value"), "parts").cast("int").alias("part"))
        .agg(F.collect_list("value").alias("values")),
        "fingerprint-tiles",
    )
    steps = [d for d in product(range(-max_bits, max_bits + 1), repeat=slices) if sum(map(abs, d)) <= max_bits and d >= (0,) * slices]
    near = F.explode(F.array(*(F.array(*(F.col("tile")[i] + F.lit(x) for i, x in enumerate(d))) for d in steps)))
    left = tiles.select("tile", F.col("part").alias("left_part"), F.col("values").alias("left_values"), near.alias("near"))
    right = tiles.select(F.col("tile").alias("near"), F.col("part").alias("right_part"), F.col("values").alias("right_values"))
    pairs = left.join(right, "near").where("near != tile or left_part <= right_part")
    return pairs.select("left_values", "right_values").mapInPandas(_close_pairs(max_bits), "node long, other long")


def fingerprint_groups(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(value, root)`` for the fingerprints in the long column of ``values`` that are linked
    to a smaller one, directly or through others."""
    return component_roots(close_fingerprints(values.distinct(), max_bits)).toDF("value", "root")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id whose fingerprint is reached by links of at most ``max_bits`` bits.

    Documents without a word (NULL or blank text) have fingerprint zero and are linked like
    any other.  Rows with one doc_id are judged one by one.  A NULL doc_id keeps its row and
    never names a component, unless the whole component has none.
    """
    prints = stored(docs.select("doc_id", fingerprints_of(shingle_words)("text").alias("value")), "fingerprints")
    least = prints.groupBy("value").agg(F.min("doc_id").alias("least"))
    roots = fingerprint_groups(prints.select("value"), max_bits)
    grouped = least.join(roots, "value", "left").select("value", "least", F.coalesce("root", "value").alias("root"))
    grouped = stored(grouped, "fingerprint-groups")
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    by_value = grouped.join(named, "root").select("value", "component_id")
    return prints.join(by_value, "value").select("doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest
    doc_id (NULL last); among rows that share it, the choice is the same in each run."""
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"], row_hash(docs).alias("row_hash"), docs["text"])
    prints = stored(rows.select("doc_id", "row_hash", fingerprints_of(shingle_words)("text").alias("value")), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")).alias("first")
    least = prints.groupBy("value").agg(first)
    roots = fingerprint_groups(prints.select("value"), max_bits)
    kept = (
        least.join(roots, "value", "left")
        .groupBy(F.coalesce("root", "value"))
        .agg(F.min("first").alias("first"))
        .select(F.coalesce("first.doc_id", F.lit(0)).alias("id"), F.col("first.unnamed").alias("unnamed"), F.col("first.row_hash").alias("row_hash"))
    )
    keyed = rows.select("row", F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("unnamed"), "row_hash")
    chosen = keyed.join(kept, ["id", "unnamed", "row_hash"], "left_semi")
    return chosen.dropDuplicates(["id", "unnamed", "row_hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
