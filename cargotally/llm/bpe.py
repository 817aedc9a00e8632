"""Byte-pair encoding of a corpus through a table of its distinct words, and back.

Spark splits the texts, the tokenizer sees each distinct word once, and the ids return to
the documents by position.  Decoding joins the ids to the table of pieces.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargotally.llm.common import corpus_table
from cargotally.llm.word_chunks import expanded, pack, squeezed, unpack, word_chunks

TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters of text in a chunk, unless one document alone is longer.
CHUNK_CHARS = 12_000_000
#: Words that the chunks ask of a bucket of the word table, on average.
BUCKET_WORDS = 150_000
#: Words handed to the tokenizer at a time.
WORDS_AT_ONCE = 5_000
#: Words whose tokens are laid out at a time, unless one document has more.
DOCUMENT_WORDS = 200_000


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the lower-casing word tokenizer in the
    folder that the environment variable TOKENIZER_DIR names.

    The tokenizer must drop white space and end words at it, since words are encoded alone.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _plain(definition: str) -> Tokenizer:
    """The tokenizer, built once in each process: its tables are large."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _asked(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each chunk by hash, with their places in the chunk's list."""
        for batch in batches:
            for chunk, words in zip(batch["chunk"], batch["words"], strict=True):
                words = words.values
                of_bucket = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(buckets)
                order = np.argsort(of_bucket, kind="stable")
                edges = np.searchsorted(of_bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                for bucket, (start, end) in enumerate(pairwise(edges.tolist())):
                    if start < end:
                        at = order[start:end]
                        # Words hold no white space.
                        text = "\n".join(words.take(pa.array(at)).to_pylist()).encode("utf-8")
                        values = [pa.array([bucket], pa.int32()), pa.array([chunk.as_py()], pa.int64()), pa.array([pack(np.diff(at, prepend=0))]), pa.array([squeezed(text)])]
                        yield pa.RecordBatch.from_arrays(values, ["bucket", "chunk", "places", "words"])

    return ask


def _answered(definition: str):
    schema = pa.schema([("of_chunk", pa.int64()), ("places", pa.binary()), ("sizes", pa.binary()), ("ids", pa.binary())])

    def answer(asked: pa.Table) -> pa.Table:
        """The token ids of each word asked for; each distinct word is encoded once."""
        lists = [expanded(data).decode("utf-8").split("\n") for data in asked["words"].to_pylist()]
        found = pa.array(list(chain.from_iterable(lists)), pa.large_string()).dictionary_encode()
        tokenizer, sizes, ids = _plain(definition), [], []
        # The library's result for a word is many times as large as its ids.
        for start in range(0, len(found.dictionary), WORDS_AT_ONCE):
            encoded = tokenizer.encode_batch_fast(found.dictionary.slice(start, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)
            lists_of_ids = [e.ids for e in encoded]
            sizes.append(np.fromiter(map(len, lists_of_ids), dtype=np.int64))
            ids.append(np.fromiter(chain.from_iterable(lists_of_ids), dtype=np.int64))
        sizes, ids = np.concatenate(sizes), np.concatenate(ids)
        starts, codes, at, rows = np.cumsum(sizes) - sizes, found.indices.to_numpy(), 0, []
        for chunk, places, size in zip(asked["chunk"].to_pylist(), asked["places"].to_pylist(), map(len, lists), strict=True):
            own, at = codes[at : at + size], at + size
            rows.append((chunk, places, pack(sizes[own]), pack(ids[ragged(starts[own], sizes[own])])))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return answer


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all pieces, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def word_tokens(chunks: DataFrame, definition: str, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """``of_chunk, places, sizes, ids`` (packed): the token ids of the words in each chunk's list.

    This is the table of distinct words, dealt by hash over as many buckets as it needs.  A chunk
    asks each bucket once, for all its words there.
    """
    n_words = chunks.agg(F.sum(F.size("words"))).first()[0] or 0
    asked = chunks.select("chunk", "words").mapInArrow(_asked(-(-n_words // bucket_words) or 1), "bucket int, chunk long, places binary, words binary")
    return asked.groupBy("bucket").applyInArrow(_answered(definition), "of_chunk long, places binary, sizes binary, ids binary")


def _per_document(make, fields: list[pa.Field]):
    """For a chunk and its words' tokens: ``make(ids, ends)`` gives the columns ``fields`` from the
    token ids of all its documents in a row and where each ends."""
    schema = pa.schema([pa.field("doc_id", pa.int64()), *fields])

    def documents(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        for row in chunk.to_pylist():
            codes, ends = unpack(row["codes"]), np.array(row["ends"], dtype=np.int64)
            sizes = np.zeros(int(codes.max(initial=-1)) + 1, dtype=np.int64)
            starts, flat, before = sizes.copy(), [np.zeros(0, dtype=np.int64)], 0
            for answer in answers.to_pylist():
                places, own = np.cumsum(unpack(answer["places"])), unpack(answer["sizes"])
                sizes[places], starts[places] = own, np.cumsum(own) - own + before
                flat.append(unpack(answer["ids"]))
                before += len(flat[-1])
            flat, of_word = np.concatenate(flat).astype(np.int32), np.concatenate([[0], np.cumsum(sizes[codes])])
            first = 0
            # Some documents at a time, so that memory does not grow with the chunk.
            for last in [*np.flatnonzero(np.diff(ends // DOCUMENT_WORDS)) + 1, len(ends)]:
                begin = int(ends[first - 1]) if first else 0
                own = codes[begin : int(ends[last - 1]) if last else 0]
                columns = make(flat[ragged(starts[own], sizes[own])], of_word[ends[first:last]] - of_word[begin])
                parts.append(pa.table([pa.array(row["doc_ids"][first:last], pa.int64()), *columns], schema=schema))
                first = last
        return pa.concat_tables(parts)

    return documents


def _join_by_position(docs: DataFrame, definition: str, make, fields: list[pa.Field], schema: str) -> DataFrame:
    chunks = word_chunks(docs, chunk_chars=CHUNK_CHARS)
    coded = chunks.select("chunk", "doc_ids", "ends", "codes")
    return coded.groupBy("chunk").cogroup(word_tokens(chunks, definition).groupBy("of_chunk")).applyInArrow(_per_document(make, fields), schema)


def piece_table(definition: str) -> pa.Array:
    """The text of every token, in order of the ids."""
    vocabulary = _plain(definition).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values(), default=-1) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    return pa.array(pieces, pa.string())


def decoded_texts(ids: np.ndarray, ends: np.ndarray, pieces: pa.Array) -> pa.Array:
    """The text of each document: its ids joined to the table of pieces, with spaces between."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(pa.array(ids))), " ")


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (array of int) and ``decoded`` (the text that the ids decode to)
    for every row of ``docs``.  NULL and blank texts have no tokens and decode to an empty
    text; repeated rows stay repeated."""
    pieces = piece_table(definition)

    def make(ids: np.ndarray, ends: np.ndarray) -> tuple:
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(ids)), decoded_texts(ids, ends, pieces)

    fields = [pa.field("token_ids", pa.list_(pa.int32())), pa.field("decoded", pa.string())]
    return _join_by_position(docs, definition, make, fields, "doc_id long, token_ids array<int>, decoded string")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document, the number of its tokens and digests of its ids and of the decoded text,
    to compare two encodings of a corpus without moving them."""
    pieces = piece_table(definition)
    numbers = pa.array([str(i) for i in range(len(pieces))])
    digest = lambda texts: pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in texts.to_pylist()], pa.string())

    def make(ids: np.ndarray, ends: np.ndarray) -> tuple:
        return pa.array(np.diff(ends, prepend=0)), digest(decoded_texts(ids, ends, numbers)), digest(decoded_texts(ids, ends, pieces))

    fields = [pa.field("n_tokens", pa.int64()), pa.field("ids_sha256", pa.string()), pa.field("decoded_sha256", pa.string())]
    return _join_by_position(docs, definition, make, fields, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of every document under the default tokenizer."""
    return token_digests(corpus_table(spark, tables_dir, "documents"), tokenizer_definition())
