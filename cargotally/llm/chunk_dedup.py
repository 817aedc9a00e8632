"""Passages that documents share, found by content-defined chunks.

A rolling hash of the last bytes cuts each text wherever it meets a fixed pattern.  Cuts
depend on nearby text only, so an insertion moves no other cut, and a shared passage is
cut alike in every document.  Chunks are compared by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table, row_hash, stored

#: One byte in so many may end a chunk.
CUT_ONE_IN = 16
#: Chunks have at least so many bytes, but for the last of a text, and at most so many.  With one byte in
#: 16 they have 41 on average.
LEAST_CHUNK, MOST_CHUNK = 16, 256
#: Neighbouring shared chunks count as a passage from this length on, in bytes.
MIN_PASSAGE_BYTES = 100
#: A random 32-bit value for each byte, by a fixed seed.
GEAR = np.random.default_rng(2016).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Bytes hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 22


def chunk_ends(data: bytes, one_in: int = CUT_ONE_IN, least: int = LEAST_CHUNK, most: int = MOST_CHUNK) -> np.ndarray:
    """Where the chunks of a text end.  The gear hash of a byte and the 31 before it is
    ``sum(GEAR[byte] << age)``.  A chunk ends where one hash in ``one_in`` does, unless another such hash
    lies fewer than ``least`` bytes before; this too depends on nearby bytes only.  What is then
    longer than ``most`` is cut at that length."""
    marks, limit = [], np.uint32((1 << 32) // one_in)
    for at in range(0, len(data), BLOCK):
        before = min(at, 31)
        gear = GEAR[np.frombuffer(data, np.uint8)[at - before : at + BLOCK]]
        for age in (1, 2, 4, 8, 16):
            gear[age:] = gear[age:] + (gear[:-age] << np.uint32(age))
        marks.append(np.flatnonzero(gear[before:] < limit) + at + 1)
    marks = np.concatenate([np.zeros(0, np.int64), *marks])
    cuts = marks[np.diff(marks, prepend=0) >= least]
    cuts = np.append(cuts[cuts < len(data)], len(data))
    lengths = np.diff(cuts, prepend=0)
    parts = np.maximum(-(-lengths // most), 1)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    ends = np.minimum(np.repeat(cuts - lengths, parts) + (within + 1) * most, np.repeat(cuts, parts))
    return ends[ends > 0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows, starts, ends, digests = [], [], [], [], []
        for doc_id, row, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "row_hash", "text")), strict=True):
            data = (text or "").encode("utf-8")
            stops = chunk_ends(data).tolist()
            begins = [0, *stops[:-1]][: len(stops)]
            ids += [doc_id] * len(stops)
            rows += [row] * len(stops)
            starts += begins
            ends += stops
            digests += [hashlib.blake2b(data[a:b], digest_size=12).digest() for a, b in zip(begins, stops, strict=True)]
        columns = [pa.array(ids, pa.int64()), pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_hash", "start", "end", "digest"])


def text_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, row_hash, start, end, digest`` of each chunk of each text, in bytes."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_hash(docs).alias("row_hash"), docs["text"])
    return rows.mapInArrow(_chunks, "doc_id long, row_hash long, start int, end int, digest binary")


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES) -> DataFrame:
    """``doc_id, start, end, first_doc_id``: passages to remove, as byte ranges of the UTF-8 text,
    and the document that keeps the passage's longest chunk.

    Each chunk stays where it occurs first (by doc_id, NULL last, then place).  Later
    occurrences that follow each other in a text make one passage if together they have
    ``min_bytes`` or more.  Documents that share nothing have no row; nor have NULL and empty
    texts.  Of rows equal in all columns, each loses what the others lose.
    """
    chunks = stored(text_chunks(docs), "text-chunks")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash", "start")
    # A digest's first place is found with a partial minimum in each task, so that frequent
    # chunks do not meet in one; the chunks that occur once are left behind.
    first = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    later = chunks.join(first, "digest").where(F.col("first") < place)
    text = Window.partitionBy("doc_id", "row_hash").orderBy("start")
    # Rows equal in all columns have each chunk once per copy; one is enough.
    once = later.withColumn("before", F.lag("start").over(text)).where("before is null or before != start")
    starts = F.coalesce(F.lag("end").over(text) != F.col("start"), F.lit(True))
    runs = once.withColumn("run", F.sum(starts.cast("int")).over(text))
    passages = runs.groupBy("doc_id", "row_hash", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max_by("first.doc_id", F.col("end") - F.col("start")).alias("first_doc_id"))
    return passages.where(F.col("end") - F.col("start") >= min_bytes).select("doc_id", "start", "end", "first_doc_id")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return repeated_passages(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
