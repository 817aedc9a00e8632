"""Row-level cleansing operators and deterministic deduplication.

Every operator takes a ``DataFrame`` plus column names and plain values and returns a
lazy ``DataFrame``; none runs an action.  Predicates that evaluate to NULL drop the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal as _Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargotally.functions.codes import MATERIAL_PATTERN
from cargotally.functions.columns import in_values
from cargotally.functions.dates import parse_yyyymmdd


def not_null_condition(columns: Iterable[str]) -> Column:
    """All listed columns are non-NULL (NaN is a value, not a NULL)."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with NULL in any listed column; empty or blank text is kept."""
    return df.where(not_null_condition(columns))


def require_in_domain(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``allowed`` (case and spaces matter)."""
    return df.where(in_values(column, allowed))


def require_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is strictly above zero."""
    return df.where(F.col(column) > 0)


def require_pattern(df: DataFrame, column: str, pattern: str = MATERIAL_PATTERN) -> DataFrame:
    """Keep rows whose value matches a Java regular expression."""
    return df.where(F.col(column).rlike(pattern))


def parse_date(df: DataFrame, column: str = "fecha_proceso") -> DataFrame:
    """Replace ``yyyyMMdd`` text by a date in place; invalid text becomes NULL, never an error."""
    return df.withColumn(column, parse_yyyymmdd(column))


def survivor_order(df: DataFrame, keys: Sequence[str], priority: Sequence[str]) -> list[str]:
    """Non-key columns in the order that picks a duplicate's survivor: ``priority`` first,
    then the remaining columns in schema order."""
    rest = [c for c in df.columns if c not in keys]
    first = [c for c in priority if c in rest]
    return first + [c for c in rest if c not in first]


def _bits(n: int) -> int:
    """Bits needed to hold the integers 0..n-1."""
    return max(1, (n - 1).bit_length())


def _packing(df: DataFrame, order: Sequence[str], domains: Mapping[str, Sequence[str]]):
    """How to pack the survivor-order columns into one non-negative 64-bit integer whose
    numeric order is their lexicographic order, NULLs last; None when they do not fit.

    Each column takes one NULL-flag bit and enough value bits: decimals up to 18 digits
    and integers as offset values, text only when its values come from ``domains``.
    """
    fields = []
    for name in order:
        dtype = df.schema[name].dataType
        if name in domains:
            values = sorted(set(domains[name]))
            enc = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(name)) - 1
            dec = (lambda vals: lambda raw: F.element_at(F.array(*[F.lit(v) for v in vals]), (raw + 1).cast("int")))(values)
            fields.append((name, _bits(len(values)), enc, dec))
        elif isinstance(dtype, T.DecimalType) and dtype.precision <= 18:
            offset, scale = 10**dtype.precision, dtype.scale
            enc = (F.col(name) * F.lit(10**scale)).cast("bigint") + F.lit(offset)
            step = F.lit(_Decimal(1).scaleb(-scale))
            dec = (lambda off, st, dt: lambda raw: ((raw - F.lit(off)).cast("decimal(20,0)") * st).cast(dt))(offset, step, dtype)
            fields.append((name, _bits(2 * offset), enc, dec))
        elif isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
            width = {T.IntegerType: 32, T.ShortType: 16, T.ByteType: 8}[type(dtype)]
            enc = F.col(name).cast("bigint") + F.lit(1 << (width - 1))
            dec = (lambda w, dt: lambda raw: (raw - F.lit(1 << (w - 1))).cast(dt))(width, dtype)
            fields.append((name, width, enc, dec))
        else:
            return None
    if sum(bits + 1 for _, bits, _, _ in fields) > 62:
        return None
    return fields


def _packed_dedup(df: DataFrame, keys: list[str], fields) -> DataFrame:
    packed = F.lit(0).cast("bigint")
    layout = []
    shift = sum(bits + 1 for _, bits, _, _ in fields)
    for name, bits, enc, dec in fields:
        shift -= bits + 1
        is_null = F.col(name).isNull()
        part = F.when(is_null, F.lit(1 << bits)).otherwise(enc)
        packed = packed + F.shiftleft(part.cast("bigint"), shift)
        layout.append((name, bits, shift, dec))
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_survivor"))
    restored = {}
    for name, bits, shift, dec in layout:
        word = F.shiftright(F.col("_survivor"), shift)
        null_flag = F.shiftright(word, bits).bitwiseAND(F.lit(1))
        raw = word.bitwiseAND(F.lit((1 << bits) - 1))
        restored[name] = F.when(null_flag == 0, dec(raw))
    return picked.select(*[F.col(c) if c in keys else restored[c].alias(c) for c in df.columns])


def dedup_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    priority: Sequence[str] = ("precio", "unidad"),
    domains: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Keep one row per key, NULL keys equal; the survivor is deterministic.

    The survivor has the lowest value of each non-key column in turn (``priority``
    columns first, then schema order), NULLs last.  It is the minimum of an ordinary
    aggregate, so Spark combines rows map-side before the shuffle: a hot key costs one
    row per map task, never one huge task, unlike a window over the key.

    When the non-key columns are numbers, or text whose possible values the caller
    lists in ``domains`` (every non-NULL value must be listed), their order is packed
    into one 64-bit integer and the aggregate is a codegen'd hash aggregate with a
    fixed-width buffer; otherwise it is the minimum of a struct of (is-NULL, value)
    pairs.  Both give the same survivor.  An empty key list removes whole-row repeats.
    """
    keys = list(keys)
    if not keys:
        return dedup_rows(df)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"dedup keys not in the table: {missing}")
    order = survivor_order(df, keys, priority)
    if not order:
        return df.select(*keys).distinct().select(*df.columns)
    packing = _packing(df, order, domains or {})
    if packing is not None:
        return _packed_dedup(df, keys, packing)
    fields = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    best = F.min(F.struct(*fields)).alias("_survivor")
    picked = df.groupBy(*keys).agg(best)
    restored = {name: F.col(f"_survivor.v{i}") for i, name in enumerate(order)}
    return picked.select(*[F.col(c) if c in keys else restored[c].alias(c) for c in df.columns])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows (NULL equals NULL)."""
    return df.distinct()
