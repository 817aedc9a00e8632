"""Property tests on generated rows: the packed dedup picks the same survivors as the
struct-based one, and the header-name rule is the same in Spark and in Python."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cargotally.functions.codes import normalize_name, normalize_name_column
from cargotally.operators.cleanse import dedup_by_keys

UNITS = ["CS", "ST"]

prices = st.one_of(
    st.none(),
    st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2, allow_nan=False),
)
rows = st.lists(
    st.tuples(
        st.sampled_from(["GT", "SV", None]),
        st.integers(min_value=-3, max_value=3),
        prices,
        st.one_of(st.none(), st.sampled_from(UNITS)),
        st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
    ),
    min_size=1,
    max_size=40,
)
SCHEMA = "pais string, ruta int, precio decimal(10,2), unidad string, cantidad int"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_packed_and_struct_dedup_agree(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    keys = ["pais", "ruta", "cantidad"]
    packed = dedup_by_keys(df, keys, ("precio", "unidad"), {"unidad": UNITS})
    plain = dedup_by_keys(df, keys, ("precio", "unidad"))
    assert sorted(map(tuple, packed.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_packed_dedup_is_a_hash_aggregate(spark):
    df = spark.createDataFrame([("GT", 1, Decimal("1.00"), "CS", 2)], SCHEMA)
    packed = dedup_by_keys(df, ["pais", "ruta", "cantidad"], ("precio", "unidad"), {"unidad": UNITS})
    text = packed._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in text and "SortAggregate" not in text
    # Too many survivor bits (price, unit and a 32-bit quantity) fall back to the struct.
    wide = dedup_by_keys(df, ["pais", "ruta"], ("precio", "unidad"), {"unidad": UNITS})
    assert "SortAggregate" in wide._jdf.queryExecution().executedPlan().toString()


names = st.text(alphabet=st.sampled_from(list("aB cD-/_.\tÑé﻿9")), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(names, min_size=1, max_size=10))
def test_header_rule_same_in_spark_and_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(normalize_name_column("raw")).collect()]
    assert got == [normalize_name(v) for v in values]
