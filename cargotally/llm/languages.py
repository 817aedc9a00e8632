"""The languages of a text, as a mixture inferred from letter n-grams.

Each word has a likelihood under each language.  Expectation-maximisation finds the shares
of the languages that explain a text's words best.  A language counts only if it explains
more than its penalty costs, so a few odd words do not make a text multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table
from cargotally.llm.word_chunks import coded

#: Letters in the longest n-grams.
ORDER = 3
#: N-grams are counted in so many hashed buckets.
BUCKETS = 1 << 16
#: Texts that a language is learned from, about.
TRAINING_TEXTS = 1000
#: Log-likelihood that a further language must gain, for each doubling of the text's words.
PENALTY = 4.0
#: One word speaks for one language over another by no more than this.
WORD_EVIDENCE = 8.0
ROUNDS = 12
#: Characters of text judged at a time, unless one text is longer.
BLOCK_CHARS = 1_000_000
#: The prediction for texts without a letter.
UNDETERMINED = "und"


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all words and the word each belongs to.  An n-gram has one to
    ``ORDER`` characters; what is no letter counts as a gap, and n-grams reach into one by a
    character at most."""
    lowered = [w.lower() for w in words]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    found, places = np.unique(codes, return_inverse=True)
    codes = np.where(np.array([chr(c).isalpha() for c in found])[places], codes, 0).astype(np.uint64)
    ends = np.cumsum([len(w) + 1 for w in lowered])
    grams, at = [], []
    for n in range(1, ORDER + 1):
        inner = codes[(n > 2) : len(codes) - n + 1 + (n > 2)] != 0
        value = np.full(len(codes) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            value = (value ^ codes[i : len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        starts = np.flatnonzero(inner)
        grams.append(value[starts] % np.uint64(BUCKETS))
        at.append(starts + (n > 2))
    at = np.concatenate(at)
    return np.concatenate(grams).astype(np.int64), np.searchsorted(ends, at, side="left").clip(max=max(len(words) - 1, 0))


class LanguageModel:
    """Languages and the log-likelihood of every n-gram bucket under each."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        self.logs = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32) / ORDER

    def word_likelihoods(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word, its likelihood under each language relative to the best, and whether it
        has a letter."""
        grams, of_word = letter_grams(words)
        logs = np.zeros((len(words), len(self.languages)))
        for i in range(len(self.languages)):
            logs[:, i] = np.bincount(of_word, self.logs[grams, i], minlength=len(words))
        return np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -WORD_EVIDENCE)), np.bincount(of_word, minlength=len(words)) > 0

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The share of each language in each text, and whether the text has a letter.

        All languages start; the least of a text's languages leaves as long as that costs less
        than its penalty.
        """
        codes, ends, words = coded(texts)
        likelihoods, lettered = self.word_likelihoods(words.to_pylist())
        of_text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        spoken = lettered[codes]
        codes, of_text = codes[spoken], of_text[spoken]
        sizes = np.bincount(of_text, minlength=len(ends))
        shares = np.zeros((len(ends), len(self.languages)))
        texts_left = np.flatnonzero(sizes)
        starts = np.cumsum(sizes) - sizes
        shares[texts_left] = 1 / max(len(self.languages), 1)
        fitted, score = self._fitted(likelihoods, codes, starts, sizes, texts_left, shares[texts_left])
        shares[texts_left] = fitted
        while len(texts_left):
            penalty = PENALTY * np.log2(sizes[texts_left] + 1)
            own = shares[texts_left]
            used = own > 0
            # Languages with less than a word's share cannot pay for themselves and leave together.
            least = np.where(used, own, np.inf).argmin(axis=1)
            small = used & (own * sizes[texts_left, None] < 1) & (own < own.max(axis=1, keepdims=True))
            leaving = small.copy()
            leaving[np.arange(len(own)), least] |= ~small.any(axis=1)
            several = used.sum(axis=1) > 1
            texts_left, own, leaving, penalty, score = (x[several] for x in (texts_left, own, leaving, penalty, score))
            if not len(texts_left):
                break
            rest = np.where(leaving, 0, own)
            rest /= rest.sum(axis=1, keepdims=True)
            fitted, new_score = self._fitted(likelihoods, codes, starts, sizes, texts_left, rest)
            better = new_score + penalty * leaving.sum(axis=1) >= score
            texts_left, score = texts_left[better], new_score[better]
            shares[texts_left] = fitted[better]
        return shares, sizes > 0

    def _fitted(self, likelihoods: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, texts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares after some rounds of expectation-maximisation, and the log-likelihoods of the
        ``texts`` before the last of them."""
        if not len(texts):
            return shares, np.zeros(0)
        lengths = sizes[texts]
        firsts = np.cumsum(lengths) - lengths
        places = np.repeat(starts[texts] - firsts, lengths) + np.arange(lengths.sum())
        words, of_text = likelihoods[codes[places]], np.repeat(np.arange(len(texts)), lengths)
        for _ in range(ROUNDS):
            joint = words * shares[of_text]
            total = joint.sum(axis=1)
            shares = np.add.reduceat(joint / total[:, None], firsts) / lengths[:, None]
        return shares, np.add.reduceat(np.log(total), firsts)


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` of at most ``BLOCK_CHARS`` bytes, or of one text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(int(np.searchsorted(total, (total[at - 1] if at else 0) + BLOCK_CHARS, side="right")), at + 1)
        yield texts.slice(at, end - at)
        at = end


def gram_counts(texts: DataFrame) -> DataFrame:
    """``lang, bucket, n``: n-grams in all ``texts`` (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for i, lang in enumerate(langs.dictionary):
                own = batch["text"].filter(pc.equal(langs.indices, i)).cast(pa.large_string())
                for block in _blocks(own):
                    codes, _, words = coded(block)
                    grams, of_word = letter_grams(words.to_pylist())
                    counts = np.bincount(grams, np.bincount(codes, minlength=len(words))[of_word] if len(words) else None, minlength=BUCKETS)
                    found = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()] * len(found), pa.string()), "bucket": pa.array(found, pa.int32()), "n": pa.array(counts[found].astype(np.int64))})

    return texts.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def held_out(doc_id: Column) -> Column:
    """Every fourth document by checksum of its id; nothing is learned from these."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned_from(docs: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of every language in ``lang``, from about ``per_language`` documents each (all, if it
    has fewer), drawn by hash of doc_id from those that are not held out.

    Each document is drawn alone by its language's share, so no task ranks a whole language.
    The texts are counted where they lie; one count for each language and bucket is collected.
    """
    usable = docs.where("lang is not null and text is not null and doc_id is not null").where(~held_out(docs["doc_id"])).select("lang", "doc_id", "text")
    # One row for each language.
    drawn = usable.groupBy("lang").agg((per_language / F.count("*")).alias("drawn"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    rows = gram_counts(usable.join(F.broadcast(drawn), "lang").where(place < F.col("drawn"))).toPandas()
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS, len(languages)))
    counts[rows["bucket"], rows["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = rows["n"]
    return LanguageModel(languages, counts)


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, languages`` of every row.

    ``languages`` maps the languages found in the text to their shares of its words; ``lang_pred`` is
    the largest of them and ``score`` its share.  NULL texts and texts without a letter are
    ``und`` with score 0, as is every text if no language was learned.
    """

    @F.pandas_udf("map<string,double>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            result = []
            for block in _blocks(pa.array(batch, pa.large_string(), from_pandas=True)):
                for shares in model.shares(block)[0] if model.languages else np.zeros((len(block), 0)):
                    result.append({model.languages[i]: float(shares[i]) for i in np.flatnonzero(shares)})
            yield pd.Series(result, dtype=object)

    mixtures = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), found("text").alias("languages"))
    shares = F.transform(F.map_entries("languages"), lambda x: F.struct(x["value"].alias("share"), x["key"].alias("lang")))
    best = F.array_max(shares)
    return mixtures.select("doc_id", "held_out", F.coalesce(best["lang"], F.lit(UNDETERMINED)).alias("lang_pred"), F.coalesce(best["share"], F.lit(0.0)).alias("score"), "languages")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language shares of every document, learned from those that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    return predicted_languages(docs, learned_from(docs))
