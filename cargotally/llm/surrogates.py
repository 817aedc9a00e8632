"""Personal data and credentials replaced by surrogates of the same kind and form.

A value has one surrogate in the whole corpus, drawn with a secret key, and no two values
share one, so references stay distinct and consistent while the originals are gone.
"""

from __future__ import annotations

import bisect
import hashlib
import hmac
import random
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.llm.common import corpus_table, row_hash, stored

#: A capital, or a letter of a script without them.
CAPITAL = r"[^\W\d_a-zß-öø-ÿа-яё]"
SMALL = r"(?:(?:van|von|der|den|de|la|du|di|da|del|dos|ter|zu) ){0,2}"
#: What follows a title: further titles, then initials, parts in capitals and the small words
#: between them, or one word in small letters.
NAME = (
    r"(?:(?:Dr|Prof|Professor|Doktor)\b\.?\s+)*(?!(?:and|und|et|y|и|or|oder|ou|o|или)\b)"
    rf"(?P<value>(?:{CAPITAL}\.[ -]?)*{SMALL}{CAPITAL}[^\W\d_]*"
    rf"(?:[ '’-](?:{CAPITAL}\. ?)*{SMALL}{CAPITAL}[^\W\d_]+)*|[^\W\d_]+)"
)
WORD = re.compile(r"[^\W\d_]+")
#: Words that start a sentence after an initial, and are no names elsewhere.
NO_NAMES = frozenset("He She It They The Er Sie Es Die Der Das Il Elle Le La Les El Ella Los Las Он Она Они".split())

#: Patterns by kind, tried in this order; the group ``value`` is what is replaced.
PATTERNS = {
    "email": r"(?P<value>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    "bearer_token": r"\bBearer\s+(?P<value>[A-Za-z0-9._~+/-]{16,})",
    "host_token": r"\bgh[pousr]_(?P<value>[A-Za-z0-9]{20,})",
    "access_key": r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b",
    # "secret: always" is prose, "secret: a1b2c3" is not; a name such as DB_PASSWORD or SECRET_KEY counts.
    "credential": (
        r"(?<![^\W_])(?i:password|passwd|pwd|(?:secret|token|api[_-]?key)(?!(?:_\w+)?\s*:\s*[^\W\d_]+[.,;!?]*(?:\s|$)))"
        r"(?:_\w+)?[\"']?\s*[=:]\s*[\"']?(?P<value>[^\s\"']{6,})"
    ),
    "ip_address": r"(?<![\d.])(?P<value>(?:\d{1,3}\.){3}\d{1,3})(?![\d.]*\d)",
    "ipv6_address": (
        r"(?<![\w:])(?P<value>(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?=[A-Fa-f]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
    ),
    "social_security": r"(?<![\w.,+/-])(?P<value>(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4})(?![\w/-]|[.,]\d)",
    "card": r"(?<!\d)(?P<value>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?<![\w.])\+\d{1,3}(?P<value>[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4})(?!\d)",
    "national_phone": (
        r"(?P<value>[(0-9](?<![\w.,+/-].)(?:"
        r"(?<=\()(?:0\d{1,4}|\d{2,3})\)[ .-]?\d{2,8}(?:[ .-]?\d{2,4}){0,3}"  # (212) 555-0187
        r"|(?<=0)[1-9]\d{0,3}[ ./-]?\d{2,8}(?:(?P<a>[ .-])\d{2,4}(?:(?P=a)\d{2,4})*)?"  # 030 1234567
        r"|(?<=[2-9])\d\d(?P<b>[ .-])[2-9]\d\d(?P=b)\d{4}"  # 212-555-0187
        r"|(?<=[6-9])\d\d(?P<c>[ -])(?!000)\d{3}(?P=c)\d{3}"  # 612 345 678
        r"))(?![\d/]|[.,-]\d)"
    ),
    "male_name": rf"\b(?:Mr|Herr|Monsieur|Señor|Sr|господин)\b\.?\s+{NAME}",
    "female_name": rf"\b(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа)\b\.?\s+{NAME}",
}
FINDERS = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
#: A text without any of these holds no value of the kind, which saves most searches.
HINTS = {
    "email": ("@",),
    "bearer_token": ("Bearer",),
    "host_token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "access_key": ("AKIA", "ASIA"),
    "credential": ("=", ":"),
    "ip_address": tuple("0123456789"),
    "ipv6_address": (":",),
    "social_security": ("-",),
    "card": tuple("0123456789"),
    "phone": ("+",),
    "national_phone": tuple("0123456789"),
    "male_name": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"),
    "female_name": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"),
}

#: Given names of surrogates by gender and script.
GIVEN_NAMES = {
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar"),
    ("female", "latin"): ("Alma", "Bella", "Clara", "Diana", "Emma", "Flora", "Helena", "Laura", "Marta", "Olivia"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
}
#: Attempts at a surrogate as long as the value.
SAME_LENGTH = 8
SYLLABLES = {"latin": ("ba", "del", "kor", "lin", "mar", "nes", "ron", "sel", "tan", "vik"), "cyrillic": ("бел", "вар", "дон", "ков", "лен", "мар", "нов", "рин", "сел", "тар")}


def _name_parts(text: str, start: int, end: int, kind: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the given names and the surname in a name.  Initials and small
    words between the parts are no parts."""
    words = [m.span() for m in WORD.finditer(text, start, end)]
    parts = [(a, b) for a, b in words if b - a > 1 and not text[a:b].islower()] or words
    given = kind.replace("_name", "_given")
    return [(a, b, "surname" if (a, b) == parts[-1] else given) for a, b in parts]


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """``start, end, kind, value`` of the entities of a text, in order, none overlapping.

    Each part of a name is one.  A name that stands after a title somewhere in the text is
    found everywhere in it, also in part.
    """
    found: list[tuple[int, int, str, str]] = []
    names: dict[str, str] = {}

    def add(start: int, end: int, kind: str) -> None:
        at = bisect.bisect(found, (start,))
        if (at == 0 or found[at - 1][1] <= start) and (at == len(found) or end <= found[at][0]):
            found.insert(at, (start, end, kind, text[start:end]))

    for kind, finder in FINDERS.items():
        if text and any(hint in text for hint in HINTS[kind]):
            for match in finder.finditer(text):
                start, end = match.span("value")
                if kind.endswith("_name"):
                    for a, b, part in _name_parts(text, start, end, kind):
                        word = text[a:b]
                        if word.islower():
                            add(a, b, part)
                        elif word not in NO_NAMES and (word not in names or names[word] == "surname"):
                            names[word] = part
                elif kind != "national_phone":
                    add(start, end, kind)
                elif 9 <= sum(map(str.isdecimal, match["value"])) <= 12:
                    add(start, end, "phone")
    if names:
        for match in WORD.finditer(text):
            if match[0] in names:
                add(*match.span(), names[match[0]])
    return found


def identity(kind: str, value: str) -> str:
    """What equal entities have in common: letters without case for addresses, digits alone
    for numbers, and for phones without the zeros dialled within a country."""
    if kind in ("card", "phone"):
        digits = re.sub(r"\D", "", value)
        return (digits.lstrip("0") or digits) if kind == "phone" else digits
    return value.lower() if kind in ("email", "ipv6_address") else value


def _reshaped(value: str, draw: random.Random) -> str:
    """Another value of the same form: digits for digits, letters for letters of the same case;
    hexadecimal stays hexadecimal.  A value without any, such as a masked one, becomes letters
    and digits."""
    hexadecimal = re.fullmatch(r"(?=.*[a-f])[0-9a-f]{8,}", value) is not None
    masked = not any(c.isdecimal() or c.isalpha() for c in value)

    def other(c: str) -> str:
        if masked:
            return draw.choice("abcdefghijklmnopqrstuvwxyz0123456789")
        if hexadecimal:
            return draw.choice("0123456789abcdef")
        if c.isdecimal():
            return draw.choice("0123456789")
        if c.isalpha():
            letter = draw.choice("абвгдезиклмнопрстуя" if "а" <= c.lower() <= "я" else "abcdefghijklmnopqrstuvwxyz")
            return letter.upper() if c.isupper() else letter
        return c

    return "".join(map(other, value))


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate of an entity's identity; another one for each ``attempt``.

    After ``SAME_LENGTH`` attempts surrogates grow, as all short values may be taken; only
    addresses of four numbers cannot.
    """
    grown = "0" * (attempt - SAME_LENGTH)
    draw = random.Random(hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256).digest())
    if kind == "ip_address":
        return ".".join(str(draw.randint(1, 254)) for _ in range(4))
    if kind == "ipv6_address":
        form = value if attempt < SAME_LENGTH else "1111:" * 7 + "1111"
        return re.sub("[0-9a-f]", lambda _: draw.choice("123456789abcdef"), form)
    if kind == "email":
        name, _, host = value.partition("@")
        host, _, top = host.rpartition(".")
        return f"{_reshaped(name + grown, draw)}@{_reshaped(host, draw)}.{top}"
    if kind == "surname" or kind.endswith("_given"):
        script = "cyrillic" if re.search("[а-яё]", value.lower()) else "latin"
        if kind == "surname":
            return "".join(draw.choices(SYLLABLES[script], k=3 + attempt)).capitalize()
        return draw.choice(GIVEN_NAMES[kind.removesuffix("_given"), script]) + "".join(draw.choices(SYLLABLES[script], k=2 * attempt))
    if kind == "phone":
        return draw.choice("123456789") + _reshaped(value[1:] + grown, draw)
    return _reshaped(value, draw) + _reshaped(grown, draw)


def _in_form(kind: str, replacement: str, original: str) -> str:
    """Digits of a surrogate under the separators of the place where it stands; what is longer
    than the original follows at the end."""
    if kind not in ("card", "phone"):
        return replacement
    zeros = sum(map(str.isdecimal, original)) - len(identity(kind, original))
    digits = iter("0" * zeros + replacement)
    return "".join([next(digits) if c.isdecimal() else c for c in original] + list(digits))


def surrogate_table(found: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, surrogate`` for the distinct ``kind, value`` in ``found``.

    Surrogates that two values share, or that are themselves a value of the corpus, are drawn
    again until there are none; each round has far fewer of them.
    """

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, a) for k, v, a in zip(kinds, values, attempts, strict=True)], dtype=object)

    table = found.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        table = stored(table.withColumn("surrogate", drawn("kind", "value", "attempt")), "surrogates")
        owners = table.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        values = table.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        met = table.join(owners, ["kind", "surrogate"]).join(values, ["kind", "surrogate"], "left")
        clash = (F.col("owner") != F.col("value")) | F.coalesce("real", F.lit(False))
        if met.where(clash).isEmpty():
            return table.select("kind", "value", "surrogate")
        table = met.select("kind", "value", (F.col("attempt") + clash.cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities`` added (in place of a
    column of that name).  NULL texts stay NULL; texts without entities stay as they are."""
    kind = "array<struct<kind: string, value: string>>"

    @F.pandas_udf(kind)
    def entities_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": identity(k, v)} for _, _, k, v in entities(t)] for t in texts], dtype=object)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, tables: pd.Series) -> pd.Series:
        out = []
        for text, table in zip(texts, tables, strict=True):
            known = {(x["kind"], x["value"]): x["surrogate"] for x in table}
            parts, at = [], 0
            for start, end, k, v in entities(text):
                parts += [text[at:start], _in_form(k, known[k, identity(k, v)], v)]
                at = end
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    rows = docs.select(F.struct("*").alias("row"), row_hash(docs).alias("row_hash"), entities_of(docs["text"]).alias("found"))
    texts = docs.select(row_hash(docs).alias("row_hash"), entities_of(docs["text"]).alias("found")).where(F.size("found") > 0)
    listed = stored(texts.distinct().select("row_hash", F.explode("found").alias("e")).select("row_hash", "e.kind", "e.value").distinct(), "entities")
    known = listed.join(surrogate_table(listed, key), ["kind", "value"])
    tables = known.groupBy("row_hash").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("table"))
    # Only texts with entities are moved to meet their surrogates.
    changed = rows.where(F.size("found") > 0).join(tables, "row_hash").withColumn("new", replaced("row.text", "table"))
    same = rows.where(F.size("found") == 0).withColumn("new", F.col("row.text"))
    columns = [F.col("new").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_entities"]
    result = lambda part: part.select(*columns, F.size("found").alias("n_entities"))
    return result(changed).union(result(same))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data and credentials.

    The key here is fixed so that reruns agree; for data that leaves the house, call
    ``with_surrogates`` with a secret one.
    """
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, b"surrogates of the sample corpus")
