"""End-to-end on 23 hand-made lines, one reason per line, and single-operator edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargotally.functions.dates import parse_bound, parse_yyyymmdd
from cargotally.operators.cleanse import dedup_by_keys, require_pattern
from cargotally.operators.transform import (
    convert_units,
    filter_date_range,
    filter_optional_equals,
    label_base_unit,
    normalize_column_names,
)
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.summary import delivery_summary
from cargotally.schema import RAW_SCHEMA, SUMMARY_COLUMNS
from cargotally.sources.csv_lines import parse_csv_lines, read_delivery_csv

# Invented delivery lines for the test; each data line pins one rule.
GOLDEN_CSV = """pais,fecha_proceso,transporte,ruta,tipo_entrega,material,precio,cantidad,unidad
GT,20250101,1,10,ZPRE,AA000001,2.50,2,CS
GT,20250101,1,10,ZVE1,AA000001,2.50,5,ST
GT,20250101,1,10,Z04,AA000001,2.50,1,CS
GT,20250101,1,10,ZPRE,AA000001,2.50,2,CS
GT,20250101,1,10,Z05,AA000001,0.00,3,ST
SV,20251231,2,20,ZPRE,BB000002,1.00,4,CS
SV,20251231,2,20,ZPRE,BB000002,1.00,4,ST
SV,20251231,2,20,ZVE1,BB000003,,7,ST
HN,20250615,3,30,ZPRE,CC000004,1.005,1,ST
GT,20241231,1,10,ZPRE,AA000001,2.50,1,ST
GT,20260101,1,10,ZPRE,AA000001,2.50,1,ST
GT,20250230,1,10,ZPRE,AA000001,2.50,1,ST
,20250101,1,10,ZPRE,AA000001,2.50,1,ST
GT,20250101,1,,ZPRE,AA000001,2.50,1,ST
GT,20250101,1,10,ZPRE,AA000001,2.50,10.0,ST
GT,20250101,1,10,ZPRE,AA000001,2.50,0,ST
GT,20250101,1,10,ZPRE,AA000001,2.50,-3,ST
GT,20250101,1,10,ZPRE,AA000001,2.50,6,KG
GT,20250101,1,10,ZPRE,AA000001,2.50,8,cs
GT,20250101,1,10,ZPRE,aa000001,2.50,1,ST
GT,20250101,1,10,ZPRE,AA00001,2.50,1,ST
GT,20250101,1,10,OTHR,AA000001,2.50,1,ST
GT,20250101,1,10,,AA000001,2.50,1,ST
"""

EXPECTED = {
    ("GT", dt.date(2025, 1, 1), 1, 10, "AA000001", Decimal("0.00"), "ST", 0, 3, 3, 2025, 1, True),
    ("GT", dt.date(2025, 1, 1), 1, 10, "AA000001", Decimal("2.50"), "ST", 45, 20, 65, 2025, 1, True),
    ("HN", dt.date(2025, 6, 15), 3, 30, "CC000004", Decimal("1.01"), "ST", 1, 0, 1, 2025, 6, False),
    ("SV", dt.date(2025, 12, 31), 2, 20, "BB000002", Decimal("1.00"), "ST", 80, 0, 80, 2025, 12, False),
    ("SV", dt.date(2025, 12, 31), 2, 20, "BB000003", None, "ST", 7, 0, 7, 2025, 12, False),
}


@pytest.fixture()
def golden_file(tmp_path):
    path = tmp_path / "entregas.csv"
    path.write_text(GOLDEN_CSV)
    return str(path)


def test_golden_summary_from_csv_file(spark, golden_file):
    raw = read_delivery_csv(spark, golden_file)
    out = delivery_summary(raw)
    assert tuple(out.columns) == SUMMARY_COLUMNS
    assert {tuple(r) for r in out.collect()} == EXPECTED


def test_golden_summary_from_landed_lines(spark):
    lines = [(1, i + 1, text) for i, text in enumerate(GOLDEN_CSV.splitlines())]
    table = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    out = delivery_summary(parse_csv_lines(table))
    assert {tuple(r) for r in out.collect()} == EXPECTED


def test_line_table_read_matches_file_read(spark, golden_file):
    # Carriage-return line ends and an empty line are dropped like the file reader does.
    lines = [(7, i + 1, text + "\r") for i, text in enumerate(GOLDEN_CSV.splitlines())] + [(7, 99, "")]
    table = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    from_lines = sorted(map(tuple, parse_csv_lines(table).collect()), key=repr)
    from_file = sorted(map(tuple, read_delivery_csv(spark, golden_file).collect()), key=repr)
    assert from_lines == from_file


def test_csv_cells_that_do_not_parse_become_null(spark):
    # Made-up lines: padded integer, overflowing price, grouped price, short and long rows.
    text = [
        "h,h,h,h,h,h,h,h,h",
        "GT,20250101, 1,10,ZPRE,AA000001,123456789.00,3,ST",
        'GT,20250101,1,10,ZPRE,AA000001,"1,50",3,ST',
        "GT,20250101,1,10,ZPRE,AA000001,1.50",
        "GT,20250101,1,10,ZPRE,AA000001,1.50,3,ST,extra,more",
    ]
    table = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(text)], "file_id bigint, line_no int, line string")
    rows = parse_csv_lines(table).collect()
    assert rows[0]["transporte"] is None and rows[0]["precio"] is None
    assert rows[1]["precio"] == Decimal("150.00")
    assert rows[2]["cantidad"] is None and rows[2]["unidad"] is None
    assert rows[3]["unidad"] == "ST"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20240229", dt.date(2024, 2, 29)),
        ("20250230", None),
        ("2025011", None),
        ("2025-01-15", None),
        (" 20250115", None),
        ("20250115\n", None),
        ("2O250115", None),
        ("00000000", None),
        (None, None),
    ],
)
def test_parse_date_never_raises(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_yyyymmdd("t")).first()[0] == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_same_with_ansi_on_and_off(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("20250230",), ("20250101",), ("2025011",)], "t string")
        assert [r[0] for r in df.select(parse_yyyymmdd("t")).collect()] == [None, dt.date(2025, 1, 1), None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_column_names_normalise_and_collisions_raise(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Fecha Proceso ` int, `Tipo-Entrega` int, `Precio/Unidad` int")
    assert normalize_column_names(df).columns == ["fecha_proceso", "tipo_entrega", "precio_unidad"]
    df = spark.createDataFrame([(1, 2, 3)], "`a  b` int, unitPrice int, `Año.(x)` int")
    assert normalize_column_names(df).columns == ["a__b", "unitprice", "año.(x)"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int")
    with pytest.raises(ValueError, match="A B.*a-b"):
        normalize_column_names(clash)


def test_large_case_counts_convert_without_overflow(spark):
    df = spark.createDataFrame([(107374183, "CS"), (6, "KG")], "cantidad int, unidad string")
    out = label_base_unit(convert_units(df, {"CS": 20, "ST": 1})).collect()
    assert out[0]["cantidad"] == 2147483660
    assert out[1]["cantidad"] is None and out[1]["unidad"] == "ST"


def test_material_with_final_line_break_passes_unchanged(spark):
    df = spark.createDataFrame([("AA000001\n",), ("AA000001 ",), ("AA000001",)], "material string")
    assert sorted(r[0] for r in require_pattern(df, "material").collect()) == ["AA000001", "AA000001\n"]


def test_range_bounds_in_both_formats_and_bad_bounds(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2024, 12, 31),)], "fecha_proceso date")
    a = filter_date_range(df, "20250101", "20251231").collect()
    b = filter_date_range(df, "2025-01-01", "2025-12-31").collect()
    assert a == b and len(a) == 1
    assert filter_date_range(df, "2025-12-31", "2025-01-01").count() == 0
    for bad in ["2025/01/01", "20250230", "2025-1-1", ""]:
        with pytest.raises(ValueError):
            parse_bound(bad)


def test_optional_country_filter(spark):
    df = spark.createDataFrame([("GT",), ("gt",), (None,)], "pais string")
    assert filter_optional_equals(df, "pais", "").count() == 3
    assert filter_optional_equals(df, "pais", None).count() == 3
    assert filter_optional_equals(df, "pais", "gt").count() == 1
    assert filter_optional_equals(df, "pais", "XX").count() == 0


def test_dedup_with_empty_keys_removes_only_whole_row_repeats(spark):
    rows = [("GT", 1, "CS"), ("GT", 1, "CS"), ("GT", 1, "ST")]
    df = spark.createDataFrame(rows, "pais string, cantidad int, unidad string")
    assert dedup_by_keys(df, []).count() == 2


def test_dedup_survivor_lowest_price_then_unit_nulls_last(spark):
    rows = [("k", None, "CS"), ("k", Decimal("2.00"), "ST"), ("k", Decimal("2.00"), "CS"), ("j", None, None), ("j", None, "ST")]
    df = spark.createDataFrame(rows, "pais string, precio decimal(10,2), unidad string")
    out = {r["pais"]: (r["precio"], r["unidad"]) for r in dedup_by_keys(df, ["pais"]).collect()}
    assert out == {"k": (Decimal("2.00"), "CS"), "j": (None, "ST")}


def test_raw_schema_is_fixed():
    assert [f.name for f in RAW_SCHEMA.fields][:3] == ["pais", "fecha_proceso", "transporte"]
    assert DeliveryRules.resolve(dedup_keys=[]).dedup_keys == ()
    with pytest.raises(ValueError):
        DeliveryRules.resolve(dedup_keys=["nope"])


def test_summary_keeps_null_price_as_its_own_group(spark, golden_file):
    out = delivery_summary(read_delivery_csv(spark, golden_file))
    assert out.where(F.col("precio_unitario").isNull()).count() == 1


def test_csv_folder_skips_every_files_header(spark, tmp_path):
    # Made-up landed files: one with English names behind a byte-order mark and CRLF ends.
    (tmp_path / "a.csv").write_text("pais,fecha_proceso,transporte,ruta,tipo_entrega,material,precio,cantidad,unidad\nGT,20250101,1,10,ZPRE,AA000001,2.50,2,CS\n")
    (tmp_path / "b.csv").write_bytes(
        "﻿country,process_date,transport,route,delivery_type,product,unit_price,quantity,uom\r\n"
        "SV,20250102,2,20,Z04,BB000002,1.00,3,ST\r\n".encode("utf-8")
    )
    rows = sorted(map(tuple, read_delivery_csv(spark, str(tmp_path)).collect()))
    assert rows == [
        ("GT", "20250101", 1, 10, "ZPRE", "AA000001", Decimal("2.50"), 2, "CS"),
        ("SV", "20250102", 2, 20, "Z04", "BB000002", Decimal("1.00"), 3, "ST"),
    ]
