"""Documents as chunks of coded words.

A chunk holds some documents, its distinct words, and each document as positions in that
list.  Jobs that need a fact about every word then move each distinct word of a chunk
once, not every occurrence, and find the facts again by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotally.llm.common import stored_by

#: Characters of text in a chunk, unless one document alone is longer.
CHUNK_CHARS = 32_000_000

CHUNK_SCHEMA = "chunk long, doc_ids array<long>, ends array<long>, codes binary, words array<string>"


def squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack(numbers: np.ndarray, width: int = 4) -> bytes:
    """Whole numbers of ``width`` bytes, compressed, all lowest bytes first, which compresses best."""
    return squeezed(np.ascontiguousarray(numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T).tobytes())


def unpack(data: bytes, width: int = 4) -> np.ndarray:
    planes = np.frombuffer(expanded(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word positions of all texts in a row, where each text ends, and the distinct words,
    frequent ones first.  NULL texts have no words."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    found = split.flatten().dictionary_encode()
    positions = found.indices.to_numpy().astype(np.int64)
    words = found.dictionary
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[positions] if len(words) else np.zeros(0, bool)
    counts = np.bincount(positions[real], minlength=len(words))
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(words), np.int64)
    rank[order] = np.arange(len(order))
    seen = np.concatenate([[0], np.cumsum(real)])
    ends = seen[np.asarray(split.offsets)[1:] - np.asarray(split.offsets)[0]]
    return rank[positions[real]], ends, words.take(pa.array(order))


def _chunks(lower_case: bool, chunk_chars: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks()
            texts = rows["text"].cast(pa.large_string()).combine_chunks()
            texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
            codes, ends, words = coded(pc.utf8_lower(texts) if lower_case else texts)
            values = {
                "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()),
                "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "ends": pa.array([ends], pa.list_(pa.int64())),
                "codes": pa.array([pack(codes)], pa.binary()),
                "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())),
            }
            return pa.RecordBatch.from_pydict(values)

        held, size = [], 0
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            at = 0
            while at < len(lengths):
                total = size + np.cumsum(lengths[at:])
                n = max(int(np.searchsorted(total, chunk_chars, side="right")), 0 if held else 1)
                if n:
                    held.append(batch.slice(at, n))
                    size, at = int(total[n - 1]), at + n
                if at < len(lengths):
                    yield chunk(held)
                    held, size = [], 0
        if held:
            yield chunk(held)

    return code


def word_chunks(docs: DataFrame, lower_case: bool = False, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Chunks of ``docs`` (``doc_id``, ``text``), stored in buckets of ``chunk``: ``chunk`` (a random id), ``doc_ids``,
    ``ends`` (of each document among the chunk's words), ``codes`` (see ``unpack``) and
    ``words``.  White space between words is not kept."""
    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.col("text"))
    return stored_by(columns.mapInArrow(_chunks(lower_case, chunk_chars), CHUNK_SCHEMA), "chunk", "word-chunks")
