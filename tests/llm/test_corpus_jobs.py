"""The corpus jobs against brute force, exact round trips and held-out texts, on small rows
that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargotally.llm import bpe, language_model, lattice, line_dedup, mixing, quality, simhash, surrogates, toxicity
from cargotally.llm.chunk_dedup import GEAR, LEAST_CHUNK, MOST_CHUNK, chunk_ends, repeated_passages
from cargotally.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, size int, row string"
ODD = [
    (1, None, None, None, 1, "a"),
    (2, "", "en", "b", 1, "a"),
    (3, "the cat sat on the mat and the cat sat on the mat again today\n" * 4, "en", "a", 1, None),
    (4, " \t\x0b ", "de", "a", 2, "a"),
    (None, "no id but some words here", "xx", "c", 2, "a"),
    (6, "Ünï çødé 😀 <|endoftext|> it's 12", "fr", "a", 3, "a"),
    (6, "Ünï çødé 😀 <|endoftext|> it's 12", "fr", "a", 3, "a"),
    (6, "another text under the same id", "fr", "b", 3, "a"),
    (7, "long " * 60_000, "en", "b", 4, "a"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).cache()


def reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_component_roots_on_chains_stars_and_rings(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(draw.randint(200, 260), draw.randint(200, 260)) for _ in range(50)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: low for n, low in reachable({n for link in links for n in link}, links).items() if n != low}
    assert got == want


def test_near_duplicate_groups_equal_brute_force(spark, odd):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abcdefgh", k=60)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t[:-1] + "z") for i, t in enumerate(texts)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {int(r.fingerprint, 16) for r in got}
    root = reachable(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3])
    least = {}
    for r in got:
        if r.doc_id is not None:
            key = root[int(r.fingerprint, 16)]
            least[key] = min(least.get(key, r.doc_id), r.doc_id)
    assert len(got) == docs.count()
    assert all(r.component_id == least.get(root[int(r.fingerprint, 16)]) for r in got)


def test_one_document_of_each_group_stays(odd):
    kept = simhash.one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 6, 6, 7]


def test_encoding_equals_the_tokenizer(odd):
    definition = bpe.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    want = []
    for doc_id, text, *_ in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, r.token_ids, r.decoded) for r in bpe.encode_documents(odd, definition).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    digests = {r.ids_sha256 for r in bpe.token_digests(odd, definition).collect()}
    assert digests == {hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() for _, ids, _ in want}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_scores_equal_direct_counts(spark, odd, order):
    more = [(20, "the cat sat on a mat"), (21, "a cat sat on the mat again"), (22, "again the cat sat")]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    rows = [(row[0], [w.lower() for w in words(row[1])]) for row in ODD + more]
    grams = lambda ws: Counter(tuple(ws[i : i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1))
    counts, total_words = Counter(), sum(len(ws) for _, ws in rows)
    for _, ws in rows:
        counts.update(grams(ws))
    want = []
    for doc_id, ws in rows:
        own, total = grams(ws), 0.0
        others = lambda gram, own=own: counts[gram] - own[gram]
        for i in range(len(ws)):
            share, longest = 1.0, min(order, i + 1)
            for n in range(longest, 0, -1):
                gram = tuple(ws[i - n + 1 : i + 1])
                if n == 1 or others(gram) > 0:
                    share *= others(gram) / others(gram[:-1]) if n > 1 else max(others(gram), 1) / (total_words - len(ws))
                    break
                share *= 0.4
            total += math.log(share)
        want.append((str(doc_id), len(ws), total))
    got = sorted((str(r.doc_id), r.n_words, r.log_score) for r in language_model.language_model_scores(docs, order=order).collect())
    for g, w in zip(got, sorted(want), strict=True):
        assert g[:2] == w[:2] and g[2] == pytest.approx(w[2])


def test_quality_counts_equal_direct_counts(odd):
    for r in quality.judged(odd).collect():
        text, ws = r.row.text or "", words(r.row.text)
        windows = [tuple(ws[i : i + 8]) for i in range(len(ws) - 7)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
        )
        assert r.base_failed == (len(ws) < 20 or 100 * len(covered) > 30 * len(ws))


def test_quality_rules_store_no_texts(monkeypatch, odd):
    written = []
    keep = quality.stored
    monkeypatch.setattr(quality, "stored", lambda df, label: written.append(df.columns) or keep(df, label))
    quality.passing(odd)
    assert written == [["of_lang", "usual_characters", "usual_words"]]


def test_each_language_has_its_own_usual_characters(spark):
    draw = random.Random(6)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=6)) for _ in range(60))
    letters = {"ru": "абвгдежзиклмн", "ar": "ابتثجحخدذرزس", "zh": "的一是不了人我在有他", None: "abcdefghij"}
    docs = spark.createDataFrame([(i, text(x), lang) for i in range(10) for lang, x in letters.items()], "doc_id long, text string, lang string")
    assert quality.passing(docs).count() == 40


def test_mix_meets_its_targets_and_repeats_exactly(spark, odd):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "abcd"[min(i % 8, 3)]) for i in range(4000)], "doc_id long, text string, source string")
    rows = mixing.with_copies(docs).select("row.doc_id", "row.source", "size", "target", "source_size", "copies").collect()
    assert sorted(rows) == sorted(mixing.with_copies(docs).select("row.doc_id", "row.source", "size", "target", "source_size", "copies").collect())
    taken, target = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(taken[s] == pytest.approx(target[s], rel=0.15) for s in target)
    assert mixing.mixed(odd).columns == odd.columns


def test_targets_follow_weights_and_limits(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 4000, "": 30, None: 700, "z": 0}
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = left / sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and weight[s] * share > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    rows = mixing.source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx({s: 3 * sizes[s] if s in capped else weight[s] * share for s in names})


def test_small_sources_come_near_their_targets(spark):
    draw = random.Random(8)
    docs = spark.createDataFrame([(i, "w " * int(draw.lognormvariate(4, 1)), f"s{i % 20}") for i in range(1000)], "doc_id long, text string, source string")
    found = mixing.with_copies(docs).groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(r.taken == pytest.approx(r.target, rel=0.05) for r in found)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


@pytest.mark.parametrize("characters", ["abeé", "ab 89"])
def test_similar_lines_equal_brute_force(spark, characters):
    draw, lines = random.Random(2), set()
    while len(lines) < 150:
        line = "".join(draw.choices(characters, k=draw.randint(8, 20)))
        at = draw.randrange(len(line))
        lines |= {line, line[:at] + line[at + 1 :], line[:at] + "ab" + line[at:], line[:at] + characters[-1] + line[at + 1 :]}
    lines = sorted(lines)
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    pairs = line_dedup.similar_lines(table)
    got = {tuple(sorted(r)) for r in pairs.collect()}
    assert got == {(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines) if i < j and edits(a, b) <= 2}


def test_keys_of_the_index_are_not_moved_again_as_probes(spark):
    keys = line_dedup.line_keys(F.lit("abcdefghijklmnopqr"))
    found = spark.range(1).select(keys.alias("keys")).select(F.array_intersect("keys.index", "keys.probes"), F.size("keys.probes")).first()
    assert tuple(found) == ([], 9)


def test_few_templated_lines_are_compared(spark):
    draw = random.Random(7)
    line = lambda: f"Order {draw.randrange(10**8):08d} was delivered to customer {draw.randrange(10**8):08d} in time."
    table = spark.createDataFrame([(i, line()) for i in range(2000)], "line_id long, line string")
    found = line_dedup.candidate_pairs(table.select("line_id", line_dedup.line_keys(F.col("line")).alias("keys")))
    assert found.count() < 0.02 * 2000 * 1999 / 2


def test_edit_check_equals_the_exact_distance(spark):
    draw = random.Random(5)
    rows = [("", ""), ("", "ab"), ("abc", ""), ("a", "ab"), ("é😀x", "é😁x")]
    for _ in range(400):
        a = "".join(draw.choice("ab😀") for _ in range(draw.randint(0, 40)))
        at, size = draw.randint(0, len(a)), draw.randint(0, 3)
        rows.append((a, a[:at] + draw.choice(["", "a", "bc", "😀ab"]) + a[at + size :]))
    pairs = spark.createDataFrame(rows, "a string, b string")
    wrong = pairs.where(line_dedup.within_edits(F.col("a"), F.col("b"), 2) != (F.levenshtein("a", "b") <= 2))
    assert wrong.count() == 0


def test_repeated_lines_stay_in_the_first_document_only(spark, odd):
    line = "This line is long enough to count as boilerplate, number 1."
    docs = spark.createDataFrame([(1, f"one\n{line}"), (2, f"{line}\ntwo"), (3, f"three\n{line[:-2]}2.")], "doc_id long, text string")
    assert sorted(map(tuple, line_dedup.without_repeated_lines(docs).collect())) == [(1, f"one\n{line}"), (2, "two"), (3, "three")]
    cleaned = line_dedup.without_repeated_lines(odd)
    assert cleaned.columns == odd.columns and cleaned.count() == len(ODD)


def test_short_lines_repeat_exactly_only(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nYes."), (2, "No.\n\nAll rights reserved."), (3, "Yes.\nAll right reserved.")], "doc_id long, text string")
    assert sorted(map(tuple, line_dedup.without_repeated_lines(docs).collect())) == [(1, "All rights reserved.\n\nYes."), (2, "No.\n"), (3, "")]


def test_documents_without_repeated_lines_are_told_from_others(spark):
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("row_hash"))
    hashes = rows.where("id % 50 = 0").select("row_hash")
    marked = {r.id for r in line_dedup.with_marks(rows, hashes).where("marked").collect()}
    assert marked >= set(range(0, 5000, 50)) and len(marked) < 1000
    assert line_dedup.with_marks(rows, hashes, most_marks=64).where("marked").count() >= len(marked)
    assert line_dedup.with_marks(rows, hashes.limit(0)).where("marked").count() == 0


def test_only_documents_with_repeated_lines_meet_their_list(spark, monkeypatch):
    met, with_marks = [], line_dedup.with_marks
    monkeypatch.setattr(line_dedup, "with_marks", lambda rows, hashes: met.append(with_marks(rows, hashes)) or met[0])
    docs = spark.range(400).selectExpr("id as doc_id", "if(id % 40 = 1, 'All rights reserved.\n', '') || 'text ' || id as text")
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert cleaned == {i: ("All rights reserved.\n" if i == 1 else "") + f"text {i}" for i in range(400)}
    assert 9 <= met[0].where("marked").count() < 200


def test_chunks_end_where_a_direct_search_ends_them():
    draw = random.Random(9)
    texts = [bytes(draw.choices(b"abcdefgh \n", k=k)) for k in (1, 15, 16, 40, 5000)] + [b"G" * 10_000, b"8" * 600 + b"some words", b""]
    for data in texts:
        ends, cut, last = [], 0, 0
        for i in range(1, len(data) + 1):
            gear = sum(int(GEAR[data[i - 1 - age]]) << age for age in range(min(i, 32))) % (1 << 32)
            marked = gear < (1 << 32) // 16
            if (marked and i - last >= LEAST_CHUNK) or i == len(data):
                ends += [*range(cut + MOST_CHUNK, i, MOST_CHUNK), i]
                cut = i
            last = i if marked else last
        assert chunk_ends(data).tolist() == ends
    assert len(chunk_ends(b"G" * 10_000)) == 40


def test_shared_passages_are_found_and_others_left_alone(spark):
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n))
    rows = []
    for i in range(0, 200, 2):
        passage = text(55)
        rows += [(j, f"{text(draw.randint(0, 99))} {passage} {text(draw.randint(0, 99))}") for j in (i, i + 1)]
    rows += [(1000 + i, text(200)) for i in range(50)] + [(None, None), (2000, "")]
    got = {(r.first_doc_id, r.doc_id) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {(i, i + 1) for i in range(0, 200, 2)}
    assert got <= want and len(got) >= 95


def test_passages_of_repeated_rows_are_found_whole(spark):
    draw = random.Random(4)
    passage = " ".join("".join(draw.choices("abcdefghijklmnop", k=7)) for _ in range(100))
    rows = [(1, f"{passage} one"), (2, f"two {passage}"), (3, f"three {passage}"), (3, f"three {passage}")]
    found = {r.doc_id: r.end - r.start for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found.keys() == {2, 3} and min(found.values()) > 600


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    base = draw.normal(size=(60, 16))
    values = np.concatenate([base, base + 0.1 * draw.normal(size=base.shape), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    units = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    got = {r.vec_id: r for r in lattice.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(rows)
    found = [got[i].n_links for i in range(len(values))]
    assert all(f <= n for f, n in zip(found, near.sum(axis=1))) and sum(found) >= 0.9 * near.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))


def test_vectors_of_doubles_are_linked(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 4.0, 6.0]), (3, [1.0, 2.0, 3.0]), (4, [-3.0, 0.0, 1.0])]
    got = lattice.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)]


def test_credentials_and_numbers_are_found_and_prose_is_left_alone():
    # All values below are made up for this test.
    found = lambda text: [(kind, value) for _, _, kind, value in surrogates.entities(text)]
    for text, kind, value in [
        ("AWS_SECRET_ACCESS_KEY=wJalrX/K7MDENG+bPx", "credential", "wJalrX/K7MDENG+bPx"),
        ('{"db_password": "swordfish"}', "credential", "swordfish"),
        ("api-key: a1b2c3d4", "credential", "a1b2c3d4"),
        ("Authorization: Bearer abc.DEF-123_456/789", "bearer_token", "abc.DEF-123_456/789"),
        ("ghp_abcdefghij0123456789ABCDEFGHIJ012345", "host_token", "abcdefghij0123456789ABCDEFGHIJ012345"),
        ("SSN 123-45-6789.", "social_security", "123-45-6789"),
        ("card 3782 822463 10005", "card", "3782 822463 10005"),
        ("from 2001:db8::8a2e:370:7334 on", "ipv6_address", "2001:db8::8a2e:370:7334"),
        ("2001:0db8:85a3:0000:0000:8a2e:0370:7334", "ipv6_address", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"),
    ]:
        assert found(text) == [(kind, value)]
        assert re.fullmatch("[0-9a-f:]+", surrogates.surrogate(kind, value, b"key")) or kind != "ipv6_address"
    for text in ("The secret: always be kind.", "a token: something given", "at 12:30:45", "call std::sort or a::b", "pages 100-200-3000"):
        assert found(text) == []


def test_surrogates_hide_values_and_keep_references(spark, odd):
    # The addresses, numbers and passwords below are made up for this test.
    docs = spark.createDataFrame(
        [(1, "Ann.Lee@mail.example.com or ann.lee@mail.example.com, +1 (988) 555-2485"), (2, "ann.lee@mail.example.com 4041 8949 7460 8795 password=b7db7aa4a5"), (3, "Frau Müller and Mr. John Smith")],
        "doc_id long, text string",
    )
    one, two, three = (r.text for r in surrogates.with_surrogates(docs, b"key").orderBy("doc_id").collect())
    address = one.split(" ")[0]
    assert one.count(address) == 2 and two.startswith(address) and "lee" not in one + two
    assert re.fullmatch(r".* \+1 \(\d{3}\) \d{3}-\d{4}", one) and re.search(r" \d{4} \d{4} \d{4} \d{4} password=[0-9a-f]{10}$", two)
    assert re.fullmatch(r"Frau \w+ and Mr\. \w+ \w+", three) and "Smith" not in three
    assert sorted(str(r.text) for r in surrogates.with_surrogates(odd, b"key").collect()) == sorted(str(row[1]) for row in ODD)


def test_surrogates_that_clash_are_drawn_again(spark):
    # Made-up surnames, more than short surrogates exist; made-up passwords, one of them masked; and
    # every address of one letter at one host of one letter.
    letters = "abcdefghijklmnopqrstuvwxyz"
    found = [("surname", f"Name{a}{b}{c}") for a in letters for b in letters for c in "xyz"]
    found += [("credential", "********"), ("credential", "*****1"), ("credential", "*****2")] + [("email", f"{a}@{b}.de") for a in letters for b in letters]
    rows = surrogates.surrogate_table(spark.createDataFrame(found, "kind string, value string"), b"key").collect()
    assert sorted((r.kind, r.value) for r in rows) == sorted(found)
    assert len({(r.kind, r.surrogate) for r in rows}) == len(found) and not {(r.kind, r.surrogate) for r in rows} & set(found)
    docs = spark.createDataFrame([(1, "password: ********")], "doc_id long, text string")
    assert re.fullmatch("password: [a-z0-9]{8}", surrogates.with_surrogates(docs, b"key").first().text)


def test_names_keep_their_references_and_national_numbers_are_found():
    # The names and numbers below are made up for this test.
    found = lambda text: [(kind, surrogates.identity(kind, value)) for _, _, kind, value in surrogates.entities(text)]
    john, smith = ("male_given", "John"), ("surname", "Smith")
    assert found("Mr John Smith came. John Smith said, and Smith's dog agreed with Mr Smith.") == [john, smith, john, smith, smith, smith]
    assert found("Mr John Paul Smith") == [john, ("male_given", "Paul"), smith]
    assert found("Mr. and Mrs. Smith met Herr Dr. J. van der Berg. He left.") == [smith, ("surname", "Berg")]
    for text in ("(212) 555-0187", "212-555-0187", "212.555.0187", "+1 212 555 0187"):
        assert found(f"Call {text}.") == [("phone", "2125550187")]
    for text in ("030 12345678", "(030) 12345678", "030/12345678", "+49 30 12345678"):
        assert found(f"Call {text}, please") == [("phone", "3012345678")]
    assert found("01 23 45 67 89 or 612 345 678") == [("phone", "123456789"), ("phone", "612345678")]
    assert found("on 01.02.2024 10:30, 2024-01-02, 0.123456789, 12 (2016) 34-40, 700 000 000") == []


def test_toxicity_is_learned_for_new_texts():
    draw = random.Random(5)
    text = lambda toxic: " ".join(draw.choices(["der", "und", "haus", "garten", "wald", "fluss"], k=draw.randint(10, 60)) + ["garstig" + draw.choice(["e", "er", "es", "en"])] * toxic)
    labels = [i % 3 == 0 for i in range(300)]
    model = toxicity.fit([text(x) for x in labels], [int(x) for x in labels], steps=150)
    import pyarrow as pa

    scores = model.scores(pa.array([text(x) for x in labels] + [None, ""]))
    assert np.mean((scores[:-2] >= toxicity.TOXIC_FROM) == labels) > 0.95 and (scores[-2:] < 0.5).all()


def test_empty_tables_give_empty_results(odd):
    docs = odd.limit(0)
    jobs = [simhash.near_duplicate_groups, simhash.one_per_group, language_model.language_model_scores, quality.passing, mixing.mixed, line_dedup.without_repeated_lines, repeated_passages]
    assert [job(docs).count() for job in jobs] == [0] * len(jobs)
    assert bpe.token_digests(docs, bpe.tokenizer_definition()).count() == 0
    assert surrogates.with_surrogates(docs, b"key").count() == 0
