"""Spelling variants against a direct comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from cargotally.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> set[tuple]:
    form, rows = {}, set()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("block_chars", [30, 16384])
def test_variants_equal_brute_force(spark, block_chars, monkeypatch):
    monkeypatch.setattr(spelling, "near_word_counts", lambda words, count=spelling.near_word_counts: count(words, block_chars))
    draw, counts = random.Random(4), {"é" * 7: 3, "é" * 8: 30, "é" * 9: 300, "a" * 200: 1, "a" * 201: 10, "😀" * 7: 5, "😀" * 8: 50}
    for _ in range(60):
        word = "".join(draw.choices("abc", k=draw.randint(7, 9)))
        at = draw.randrange(len(word))
        for variant in (word, word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]):
            counts[variant] = draw.choice([1, 2, 20, 20, 200, 2000])
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts) and set(map(tuple, rows)) == variants(counts)


def test_words_are_counted_with_typing_errors(spark):
    texts = [(i, "Wonderful-Wonderful ÉTUDIANTS×x straightforwardness short1234567 Straightforwardness") for i in range(100)]
    texts += [(100, None), (None, "wonderful"), (101, ""), (102, "b" * 50_000), (103, "b" * 50_000), (103, "b" * 50_000)]
    want = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda x: x[0].lower(), run)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if draw % 31 == 0:
                run = run[: draw % len(run)] + run[draw % len(run) + 1 :]
            want[run] += len(run) >= 7
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, n int")
    assert {r.word: r.n for r in spelling.corpus_words(docs).collect()} == {w: n for w, n in want.items() if n > 1}
    assert spelling.spelling_variants(spelling.corpus_words(docs.limit(0))).count() == 0
