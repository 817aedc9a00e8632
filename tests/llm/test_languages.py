"""Language shares on texts that the tests make up from invented words."""

from __future__ import annotations

import random
import zlib

import pytest

from cargotally.llm import languages

SYLLABLES = {"aa": ["the", "ing", "tion", "er", "wh", "ou"], "bb": ["sch", "ung", "keit", "ei", "der", "ü"], "cc": ["ción", "que", "ado", "ll", "ñ", "os"], "dd": ["при", "ство", "ать", "не", "ый"]}


def text(draw: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def labelled():
    draw = random.Random(9)
    return [(i, text(draw, lang, draw.randint(3, 80)), lang) for i, lang in enumerate(draw.choices(list(SYLLABLES), [5, 2, 2, 1], k=400))]


def predictions(spark, rows, learned_rows=None):
    schema = "doc_id long, text string, lang string, score string"
    frame = lambda items: spark.createDataFrame([(*row, "x") for row in items], schema)
    model = languages.learned_from(frame(learned_rows or rows))
    return languages.predicted_languages(frame(rows), model).collect()


def test_held_out_texts_get_their_language(spark, labelled):
    rows = predictions(spark, labelled)
    assert len(rows) == len(labelled) and all(r.held_out == held_out(r.doc_id) for r in rows)
    right = [r.lang_pred == labelled[r.doc_id][2] for r in rows if r.held_out]
    assert len(right) > 50 and sum(right) >= 0.98 * len(right)


def test_held_out_labels_change_nothing(spark, labelled):
    changed = [(i, x, "aa" if held_out(i) else lang) for i, x, lang in labelled]
    assert predictions(spark, labelled) == predictions(spark, labelled, changed)


def test_mixed_texts_get_shares(spark, labelled):
    draw = random.Random(10)
    mixed = [(1000, f"{text(draw, 'bb', 60)}\n{text(draw, 'dd', 140)}", None)]
    (row,) = (r for r in predictions(spark, labelled + mixed) if r.doc_id == 1000)
    assert row.lang_pred == "dd" and row.score == pytest.approx(0.7, abs=0.05) and set(row.languages) == {"bb", "dd"}


def test_odd_texts(spark, labelled):
    odd = [(1000, None, "aa"), (1001, "", None), (1002, " 12 -- 34 \x0b", "bb"), (1003, "sch" * 400_000, "bb"), (None, "the tion", "aa"), (1004, "😀 tion퟿ ing", None)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in predictions(spark, labelled + odd + odd[:1]) if r.doc_id is None or r.doc_id >= 1000}
    assert [got[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert (got[1003][0], got[None][0], got[1004][0]) == ("bb", "aa", "aa")


def test_without_labels_nothing_is_determined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[2:4] for r in languages.predicted_languages(docs, languages.learned_from(docs)).collect()] == [("und", 0.0)]
    assert languages.predicted_languages(docs.limit(0), languages.learned_from(docs.limit(0))).count() == 0
