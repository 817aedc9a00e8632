"""Language-model scores of documents by stupid backoff, from n-gram counts of the corpus.

Every chunk of documents lists its distinct n-grams by hash.  The lists are cut into ranges of
hashes; each range is summed to its part of the count table and joined to the lists it came
from.  A list is sorted, so it moves as small differences, and the counts go back in its order.
A document is scored against all others: its own n-grams are taken off the counts, or
each text would predict itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table
from cargotally.llm.word_chunks import pack, unpack, word_chunks

#: Words in the longest n-grams.
ORDER = 3
#: What a word costs for each n-gram ending in it that is found in no other document.
BACKOFF = 0.4
#: Characters of text in a chunk, unless one document alone is longer.
CHUNK_CHARS = 8_000_000
#: A range of hashes holds about so many n-grams at most, which bounds the memory of its task.
RANGE_NGRAMS = 3_000_000

LIST_SCHEMA = pa.schema([("range", pa.int32()), ("of_chunk", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
OTHERS_SCHEMA = pa.schema([("range", pa.int32()), ("of_chunk", pa.int64()), ("others", pa.binary())])


def distinct_ngrams(codes: np.ndarray, ends: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 2 to ``order``, the distinct n-grams within documents, as ``position
    of the n-gram without its last word << 32 | last word``; their counts; and for each word the
    position of the n-gram that it ends, -1 where its document has too few words before it."""
    ends = np.asarray(ends, dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    place = np.arange(len(codes)) - np.repeat(starts, ends - starts)
    of_word = codes
    for n in range(2, order + 1):
        at = np.flatnonzero(place >= n - 1)
        grams, found, counts = np.unique((of_word[at - 1] << 32) | codes[at], return_inverse=True, return_counts=True)
        of_word = np.full(len(codes), -1, dtype=np.int64)
        of_word[at] = found
        yield grams, counts, of_word


def listed_ngrams(codes: np.ndarray, ends: np.ndarray, words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All distinct n-grams of a chunk up to ``order`` words: their hashes, their counts, and for each
    length the place in these lists of the n-gram that each word ends (-1: none)."""
    word_hash = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))
    hashes, counts, levels = [word_hash], [np.bincount(codes, minlength=len(word_hash))], [codes]
    offset = len(word_hash)
    for grams, times, of_word in distinct_ngrams(codes, ends, order):
        first, last = hashes[-1][grams >> 32], word_hash[grams & 0xFFFFFFFF]
        hashes.append((first * np.uint64(0x9E3779B97F4A7C15) ^ (last >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + last)
        counts.append(times)
        levels.append(np.where(of_word < 0, -1, of_word + offset))
        offset += len(grams)
    return np.concatenate(hashes), np.concatenate(counts), levels


def _lists(order: int, ranges: int):
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-grams of each chunk in each range of hashes, sorted, with their counts there."""
        for batch in batches:
            for chunk, ends, data, words in zip(*(batch[c] for c in ("chunk", "ends", "codes", "words")), strict=True):
                hashes, counts, _ = listed_ngrams(unpack(data.as_py()), ends.values, words.values, order)
                by_hash = np.argsort(hashes, kind="stable")
                hashes, counts = hashes[by_hash], counts[by_hash]
                cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
                for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    if start < end:
                        steps = np.diff(hashes[start:end], prepend=np.uint64(0))
                        yield pa.RecordBatch.from_pylist(
                            [{"range": i, "of_chunk": chunk.as_py(), "grams": pack(steps, 8), "counts": pack(counts[start:end], 8)}], LIST_SCHEMA
                        )

    return listed


def counted_elsewhere(lists: pa.Table) -> pa.Table:
    """For each list of one range, how often the other lists hold each of its n-grams."""
    grams = [np.cumsum(unpack(x.as_py(), 8).view(np.uint64)) for x in lists["grams"]]
    counts = np.concatenate([unpack(x.as_py(), 8) for x in lists["counts"]])
    cuts = np.cumsum([len(x) for x in grams])[:-1]
    every = np.concatenate(grams)
    del grams
    by_hash = np.argsort(every, kind="stable")
    every = every[by_hash]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    totals = np.add.reduceat(counts[by_hash], starts)
    others = np.empty_like(counts)
    others[by_hash] = np.repeat(totals, np.diff(starts, append=len(every)))
    others -= counts
    return pa.table([lists["range"], lists["of_chunk"], pa.array([pack(x, 8) for x in np.split(others, cuts)], pa.binary())], schema=OTHERS_SCHEMA)


def _scores(total_words: int, order: int, backoff: float):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_score", pa.float64())])

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        ids, sizes, sums = [], [], []
        for row in range(len(chunk)):
            doc_ids, stops = chunk["doc_ids"][row].as_py(), chunk["ends"][row].as_py()
            hashes, counts, levels = listed_ngrams(unpack(chunk["codes"][row].as_py()), np.array(stops, np.int64), chunk["words"][row].values, order)
            if len(hashes):
                others = [unpack(x.as_py(), 8) for x in found.sort_by("range")["others"]]
                counts[np.argsort(hashes, kind="stable")] += np.concatenate(others)
            del hashes
            start = 0
            for doc_id, end in zip(doc_ids, stops, strict=True):
                rest = max(total_words - (end - start), 1)
                shorter = logs = None
                for level in levels:
                    own = level[start:end]
                    _, at, times = np.unique(own, return_inverse=True, return_counts=True)
                    others = np.where(own < 0, 0, counts[own] - times[at])
                    if shorter is None:
                        logs = np.log(np.maximum(others, 1) / rest)
                    else:
                        before = np.concatenate([[0], shorter[:-1]])[: len(own)]
                        lower = logs + np.where(own < 0, 0, np.log(backoff))
                        logs = np.where(others > 0, np.log(np.maximum(others, 1) / np.maximum(before, 1)), lower)
                    shorter = others
                ids.append(doc_id)
                sizes.append(end - start)
                sums.append(float(logs.sum()))
                start = end
        return pa.table([pa.array(c, f.type) for c, f in zip((ids, sizes, sums), schema, strict=True)], schema=schema)

    return score


def language_model_scores(docs: DataFrame, backoff: float = BACKOFF, order: int = ORDER) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` for every row of ``docs``.

    A word scores the share of the occurrences of the ``order - 1`` words before it that it
    follows, counted in all other rows; if it never follows them there, ``backoff`` times its
    score after one word less, down to its own share of all words (a word found nowhere else
    counts as seen once).  ``log_score`` sums the natural
    logarithms.  Case does not count.  Texts without a word score 0 with a NULL mean; a row
    repeated in the corpus is well predicted by its copies.
    """
    chunks = word_chunks(docs, lower_case=True, chunk_chars=CHUNK_CHARS)
    total = chunks.agg(F.sum(F.expr("ends[size(ends) - 1]"))).first()[0] or 0
    ranges = total * order // RANGE_NGRAMS + 1
    lists = chunks.select("chunk", "ends", "codes", "words").mapInArrow(_lists(order, ranges), "range int, of_chunk long, grams binary, counts binary")
    others = lists.groupBy("range").applyInArrow(counted_elsewhere, "range int, of_chunk long, others binary")
    coded = chunks.select("chunk", "doc_ids", "ends", "codes", "words")
    scores = coded.groupBy("chunk").cogroup(others.groupBy("of_chunk")).applyInArrow(_scores(total, order, backoff), "doc_id long, n_words long, log_score double")
    return scores.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backoff scores of every document against the rest of the corpus."""
    return language_model_scores(corpus_table(spark, tables_dir, "documents"))
