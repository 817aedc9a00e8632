"""The filter audit against running every order of the filters."""

from __future__ import annotations

import re
from itertools import permutations

from cargotally.llm import filter_audit


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(c in text for c in "#$%&*|"),
    }
    return {name for name, fails in tests.items() if fails}


def audit(rows: list[tuple], good: set, toxic: set) -> dict:
    texts = [(doc_id, text or "", lang or "") for doc_id, text, lang in rows]
    sets = [(lang, doc_id, failed(text) | {"E" for d, t, _ in texts if t == text and doc_id is not None and d is not None and d < doc_id}) for doc_id, text, lang in texts]
    found = {}
    for part in {x[0] for x in sets}:
        own, by_filter = [x for x in sets if x[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[2]], [x for x in left if name not in x[2]]
                by_filter[name] += len(gone)
                failing = [x for x in own if name in x[2]]
                found[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(x[2] == {name} for x in own), sum(x[1] in good for x in gone), sum(x[1] in toxic for x in gone)]
        for (of, order, step), counts in found.items():
            if of == part:
                counts.append(by_filter[order[step - 1]])
    return found


def test_counts_equal_running_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_AT_ONCE", 3)
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(1, None, None), (2, "", "en"), (3, long, "en"), (4, long, "de"), (5, f"{long} #", "en"), (6, "AB " * 300, "de"), (7, "a " * 70_000, "en")]
    rows += [(8, f"{long} #", "en"), (8, f"{long} #", "en"), (8, "other text, same id", "en"), (None, long, "en"), (9, "Words.", "")]
    rows += [(20 + i, f"{long} copy", "fr") for i in range(12)] + [(2, "Ünï|😀", "fr"), (3, f"{long}\x1c", "en")]
    labels = spark.createDataFrame([(3, 1, 0), (4, 1, 1), (8, 0, 1), (8, 1, None), (25, None, 1), (None, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "doc_id long, text string, lang string, docs int, fails string")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.filter_audit(docs, labels).collect()}
    assert got == audit(rows, {3, 4, 8}, {4, 8, 25})
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0
    assert filter_audit.filter_audit(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
