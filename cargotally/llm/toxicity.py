"""Toxicity scores of whole texts by a small recurrent network with attention.

Each word enters as what its spelling and its letter groups say about toxicity in the
labelled texts.  A bidirectional gated recurrent network reads overlapping windows of
words, attention pools each window, and a text is as toxic as its worst window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table
from cargotally.llm.word_chunks import coded

WINDOW, STEP = 16, 8
HIDDEN = 6
GRAM = 5
#: Labelled texts that the model is fitted on, at most, for each of the two labels.
TRAINING_TEXTS = 1500
TOXIC_FROM = 0.7
#: Windows scored at a time.
BATCH = 8192

Parameters = dict[str, np.ndarray]


def letter_groups(word: str) -> set[str]:
    marked = f"^{word}$"
    return {marked[i : i + GRAM] for i in range(max(len(marked) - GRAM + 1, 1))}


def plain(word: str) -> str:
    return re.sub(r"[\W_]+", "", word.lower())


class WordEvidence:
    """Log odds of words and letter groups between toxic and other texts, by the number of
    texts that hold them.  What was never seen says nothing (0)."""

    def __init__(self, texts: list[set[str]], labels: np.ndarray):
        self.sizes = np.bincount(labels, minlength=2).clip(1).tolist()
        self.counts: dict[str, list[int]] = {}
        for words, label in zip(texts, labels, strict=True):
            for item in words.union(*map(letter_groups, words)):
                self.counts.setdefault(item, [0, 0])[label] += 1

        # Most items stand in a single text and say little to others.
        self.known = {item: odds for item, (clean, toxic) in self.counts.items() if clean + toxic > 1 and (odds := self._odds(clean, toxic))}

    def _odds(self, clean: int, toxic: int) -> float:
        share = self.sizes[1] / (self.sizes[0] + self.sizes[1])
        return log((toxic + share) / share) - log((clean + 1 - share) / (1 - share))

    def without(self, label: int) -> dict[str, float]:
        """The odds as a text with this label sees them that was counted: without itself."""
        seen = {item: (max(n[0] - (label == 0), 0), max(n[1] - (label == 1), 0)) for item, n in self.counts.items()}
        table = {pair: self._odds(*pair) for pair in set(seen.values())}
        return {item: table[pair] for item, pair in seen.items()}


def word_inputs(word: str, odds: dict[str, float]) -> tuple[float, float, float]:
    """Evidence of a word: its own, its strongest letter group's, and their mean."""
    word = plain(word)
    groups = [odds.get(g, 0.0) for g in letter_groups(word)]
    return odds.get(word, 0.0) / 4, max(groups) / 4, sum(groups) / len(groups) / 4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_parameters(inputs: int = 3, hidden: int = HIDDEN, seed: int = 0) -> Parameters:
    draw = np.random.default_rng(seed)
    shapes = {"attend": (2 * hidden, 2 * hidden), "query": (2 * hidden,), "out": (2 * hidden,)}
    for side in "fb":
        shapes |= {f"{side}_in": (inputs, 3 * hidden), f"{side}_bias": (3 * hidden,), f"{side}_state": (hidden, 3 * hidden)}
    return {k: draw.standard_normal(s) * 0.4 * ("bias" not in k) for k, s in shapes.items()} | {"shift": np.zeros(1)}


def _read(p: Parameters, side: str, projected: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction over ``(time, window, 3 * hidden)`` inputs; places without a word
    keep the state."""
    h_size = p[f"{side}_state"].shape[0]
    h = np.zeros((projected.shape[1], h_size), projected.dtype)
    states, kept = np.empty((*projected.shape[:2], h_size), projected.dtype), []
    times = range(len(projected)) if side == "f" else reversed(range(len(projected)))
    for t in times:
        mixed = h @ p[f"{side}_state"]
        gates = sigmoid(projected[t, :, : 2 * h_size] + mixed[:, : 2 * h_size])
        z, r = gates[:, :h_size], gates[:, h_size:]
        fresh = np.tanh(projected[t, :, 2 * h_size :] + r * mixed[:, 2 * h_size :])
        kept.append((t, h, z, r, fresh, mixed[:, 2 * h_size :]))
        h = np.where(real[t][:, None], (1 - z) * fresh + z * h, h)
        states[t] = h
    return states, kept


def _pooled(p: Parameters, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
    keys = np.tanh(states @ p["attend"])
    weights = np.exp((keys @ p["query"]).clip(-30, 30)) * real
    weights /= np.maximum(weights.sum(axis=0), 1e-9)
    pooled = (weights[:, :, None] * states).sum(axis=0)
    return pooled @ p["out"] + p["shift"][0], pooled, weights, keys


def window_logits(p: Parameters, forward: np.ndarray, backward: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Scores of windows from the projected inputs of both directions."""
    states = np.concatenate([_read(p, "f", forward, real)[0], _read(p, "b", backward, real)[0]], axis=2)
    return _pooled(p, states, real)[0]


def gradients(p: Parameters, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[float, Parameters]:
    """Mean log loss over windows ``(time, window, inputs)`` and its gradient."""
    runs = {side: _read(p, side, x @ p[f"{side}_in"] + p[f"{side}_bias"], real) for side in "fb"}
    states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
    logits, pooled, weights, keys = _pooled(p, states, real)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    d_logit = (sigmoid(logits) - labels) / len(labels)
    g = {"out": pooled.T @ d_logit, "shift": np.array([d_logit.sum()])}
    d_pooled = d_logit[:, None] * p["out"]
    toward = (states * d_pooled).sum(axis=2)
    d_score = weights * (toward - (weights * toward).sum(axis=0))
    g["query"] = np.einsum("tb,tbk->k", d_score, keys)
    d_keys = d_score[:, :, None] * p["query"] * (1 - keys**2)
    g["attend"] = np.einsum("tbi,tbk->ik", states, d_keys)
    d_states = weights[:, :, None] * d_pooled + d_keys @ p["attend"].T
    half = states.shape[2] // 2
    for side, part in (("f", d_states[:, :, :half]), ("b", d_states[:, :, half:])):
        state = p[f"{side}_state"]
        d_h, d_state, d_projected = np.zeros_like(part[0]), np.zeros_like(state), np.zeros((*part.shape[:2], 3 * half))
        for t, h, z, r, fresh, mixed in reversed(runs[side][1]):
            d_h = d_h + part[t]
            here = d_h * real[t][:, None]
            d_fresh = here * (1 - z) * (1 - fresh**2)
            d_gates = np.concatenate([here * (h - fresh) * z * (1 - z), d_fresh * mixed * r * (1 - r)], axis=1)
            d_projected[t] = np.concatenate([d_gates, d_fresh], axis=1)
            d_mixed = np.concatenate([d_gates, d_fresh * r], axis=1)
            d_state += h.T @ d_mixed
            d_h = d_h * ~real[t][:, None] + here * z + d_mixed @ state.T
        g |= {f"{side}_state": d_state, f"{side}_in": np.einsum("tbi,tbk->ik", x, d_projected), f"{side}_bias": d_projected.sum(axis=(0, 1))}
    return loss, g


def window_places(ends: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of all windows, ``n_words`` where there is none, and each window's
    text.  Windows overlap by half and cover every word; a text without one has none."""
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    counts = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // STEP), 0), 0)
    of_text = np.repeat(np.arange(len(ends)), counts)
    number = np.arange(len(of_text)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (starts[of_text] + number * STEP)[:, None] + np.arange(WINDOW)
    return np.where(places < ends[of_text][:, None], places, n_words), of_text


class ToxicityModel:
    """A fitted network with the word evidence that it reads."""

    def __init__(self, odds: dict[str, float], parameters: Parameters):
        self.odds, self.parameters, self.scale = odds, {k: v.astype(np.float32) for k, v in parameters.items()}, (1.0, 0.0)

    def worst_windows(self, codes: np.ndarray, ends: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """The highest window score of each text, from the inputs of its coded words; the score
        of a window without words for empty texts."""
        p = self.parameters
        inputs = np.concatenate([inputs, np.zeros((1, inputs.shape[1]))]).astype(np.float32)
        tables = [inputs @ p[f"{side}_in"] + p[f"{side}_bias"] for side in "fb"]
        codes = np.concatenate([codes, [len(inputs) - 1]])
        places, of_text = window_places(ends, len(codes) - 1)
        worst = np.full(len(ends), -np.inf, dtype=np.float32)
        for at in range(0, len(places), BATCH):
            words = codes[places[at : at + BATCH].T]
            logits = window_logits(p, tables[0][words], tables[1][words], words < len(inputs) - 1)
            np.maximum.at(worst, of_text[at : at + BATCH], logits)
        return np.where(np.isinf(worst), p["shift"][0], worst)

    def scores(self, texts: pa.Array) -> np.ndarray:
        codes, ends, words = coded(texts)
        inputs = np.array([word_inputs(w, self.odds) for w in words.to_pylist()]).reshape(-1, 3)
        return sigmoid(self.scale[0] * self.worst_windows(codes, ends, inputs).astype(float) + self.scale[1])


def fit(texts: list[str], labels: list[int], steps: int = 400, seed: int = 0) -> ToxicityModel:
    """A model from labelled texts.  Each text is seen without its own share of the evidence,
    as new texts are.  Toxic texts are trained on where the evidence is strongest; others there
    and at random places."""
    labels = np.array(labels, dtype=np.int64)
    words = [t.split() for t in texts]
    evidence = WordEvidence([{plain(w) for w in ws} for ws in words], labels)
    others = [evidence.without(label) for label in (0, 1)]
    draw = np.random.default_rng(seed)
    seen = []
    chosen, targets = [np.zeros((1, WINDOW, 3))], [0]
    for ws, label in zip(words, labels.tolist(), strict=True):
        known = {w: word_inputs(w, others[label]) for w in set(ws)}
        x = np.array([known[w] for w in ws]).reshape(-1, 3)
        seen.append(x)
        places, _ = window_places(np.array([len(ws)]), len(ws))
        if len(places):
            windows = np.concatenate([x, np.zeros((1, 3))])[places]
            strength = windows[:, :, :2].sum(axis=2).max(axis=1)
            picked = {int(strength.argmax())} | (set() if label else set(draw.integers(len(places), size=2).tolist()))
            chosen += [windows[i : i + 1] for i in picked]
            targets += [label] * len(picked)
    x, y = np.concatenate(chosen), np.array(targets)
    p = new_parameters(seed=seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    groups = [np.flatnonzero(y == label) for label in (0, 1) if (y == label).any()]
    for step in range(1, steps + 1):
        rows = np.concatenate([draw.choice(group, 64) for group in groups])
        batch = x[rows].transpose(1, 0, 2)
        _, g = gradients(p, batch, (batch != 0).any(axis=2), y[rows])
        for k in p:
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            p[k] = p[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    model = ToxicityModel(evidence.known, p)
    sizes = np.array([len(s) for s in seen], dtype=np.int64)
    worst = model.worst_windows(np.arange(sizes.sum()), np.cumsum(sizes), np.concatenate([np.zeros((0, 3)), *seen])).astype(float) if len(seen) else np.zeros(0)
    a, b = 1.0, 0.0
    for _ in range(300 if len(groups) == 2 and len(worst) else 0):
        off = sigmoid(a * worst + b) - labels
        a, b = max(a - 0.05 * float((off * worst).mean()), 0.1), b - 0.5 * float(off.mean())
    model.scale = (a, b)
    return model


def held_out(doc_id: Column) -> Column:
    """Every third document by checksum of its id; their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fitted_on(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from at most ``per_label`` labelled texts of each kind, drawn by hash of doc_id
    from all that are not held out."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    sample = [usable.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(per_label) for label in (0, 1)]
    # The sample has a fixed size, so only its texts are moved.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id").orderBy("doc_id").limit(4 * per_label).collect()
    return fit([r["text"] or "" for r in rows], [r["toxic"] for r in rows])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_FROM`` on) of every
    row; NULL and empty texts get the score of a window without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(pa.array(texts, pa.large_string(), from_pandas=True)))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the table ``labels``."""
    docs = corpus_table(spark, tables_dir, "documents")
    return toxicity_scores(docs, fitted_on(docs, corpus_table(spark, tables_dir, "labels")))
