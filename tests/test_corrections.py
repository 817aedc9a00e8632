"""Corrected files and rerun ranges, on small made-up files and against a direct computation
over the landed ones."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from cargotally.operators.quality import QualityGateError
from cargotally.plans import corrections, file_queries
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.summary import delivery_summary_with_key
from cargotally.plans.summary_sql import SUMMARY_CTES
from cargotally.schema import RAW_COLUMNS
from cargotally.sources.csv_lines import parse_csv_lines
from cargotally.sources.store import read_store
from cargotally.tables import read_table
from tests.conftest import multiset

LOG = "file_id long, file_name string, env string, landed_at timestamp, sender string, resend_of long"
LINES = "file_id long, line_no int, line string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 5, n)


def file_lines(file_id: int, *rows: str) -> list[tuple]:
    return [(file_id, i, line) for i, line in enumerate(("header", *rows), 1)]


def line(country: str, date: str, quantity: int) -> str:
    return f"{country},{date},1,2,ZPRE,AA000001,1.50,{quantity},ST"


def stored_units(spark, store: str) -> dict:
    return {(r.fecha_folder, r.pais): r.total_unidades for r in read_store(spark, store).collect()}


def test_newest_versions_replace_older_ones(spark, tmp_path):
    # Made-up files: 1 is corrected twice, 2 moves to another date, 3 loses all lines, 4 is a test file.
    log = [(1, "a", "prod", day(1), "x", None), (1, "a", "prod", day(1), "x", None), (2, "b", "prod", day(1), "x", None), (3, "c", "prod", day(1), None, None), (4, "d", "develop", day(1), "x", None), (5, "a (1)", "prod", day(3), "x", 1)]
    corrected = [(1, "a", "prod", day(2), "y", 1), (2, "a", "prod", day(3), "y", 1), (3, "b", "prod", day(2), None, 2), (4, "c", "prod", day(2), None, 3), (5, "b", "develop", day(9), None, 2)]
    lines = file_lines(1, line("GT", "20250401", 1)) + file_lines(2, line("G/T =", "20250402", 2), line("SV", "20250402", 2)) + file_lines(3, line("HN", "20250403", 3))
    lines += file_lines(4, line("EC", "20250404", 4)) + file_lines(5, line("GT", "20250401", 5))
    fixed = file_lines(1, line("GT", "20250401", 10)) + file_lines(2, line("GT", "20250401", 20)) + file_lines(3, line("G/T =", "20250330", 30), line("SV", "20250402", 30)) + file_lines(4) + file_lines(5, line("PA", "20250405", 50))
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((log, LOG), (lines, LINES), (corrected, LOG), (fixed, LINES))]
    store = str(tmp_path / "store")
    corrections.apply_corrections(tables[0], tables[1], tables[2].limit(0), tables[3], store)
    assert stored_units(spark, store) == {("20250401", "GT"): 5, ("20250402", "G/T ="): 2, ("20250402", "SV"): 2, ("20250403", "HN"): 3}
    for _ in range(2):
        corrections.apply_corrections(*tables, store)
        assert stored_units(spark, store) == {("20250401", "GT"): 20, ("20250330", "G/T ="): 30, ("20250402", "SV"): 30}
    with pytest.raises(QualityGateError):
        corrections.apply_corrections(*tables, store, DeliveryRules(routine_types=("ZPRE",), bonus_types=("ZPRE",)))
    assert stored_units(spark, store)["20250401", "GT"] == 20


def test_corrected_store_equals_direct_computation(spark, sf001):
    table = lambda name: duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    files = {}
    for corrected, name in enumerate(("delivery_file_log", "corrected_file_log")):
        rows = table(name)
        for row in (dict(zip(rows.columns, r, strict=True)) for r in rows.fetchall()):
            if row["env"] == "prod":
                files[corrected, row["file_id"]] = (row["landed_at"], corrected, row["file_id"]), row["file_id"] if row["resend_of"] is None else row["resend_of"]
    newest = {}
    for version, original in files.values():
        newest[original] = max(newest.get(original, version), version)
    current = {(corrected, file_id) for _, corrected, file_id in newest.values()}
    con, found = duckdb.connect(), {}
    for corrected, name in enumerate(("delivery_files", "corrected_files")):
        found[corrected] = parse_csv_lines(read_table(spark, sf001, name), keep=("file_id",)).toArrow()
    summaries = {}
    for which, chosen in (("old", {k for k in files if k[0] == 0}), ("new", current)):
        parts = []
        for corrected, typed in found.items():
            ids = [file_id for c, file_id in chosen if c == corrected]
            con.register(f"typed{corrected}", typed)
            parts.append(f"SELECT {', '.join(RAW_COLUMNS)} FROM typed{corrected} WHERE file_id IN ({', '.join(map(str, ids))})")
        con.execute(f"CREATE OR REPLACE TABLE deliveries AS {' UNION ALL '.join(parts)}")
        summaries[which] = con.sql(SUMMARY_CTES + " SELECT *, strftime(fecha_proceso, '%Y%m%d') AS fecha_folder FROM summary").fetchall()
    key = lambda row: (row[-1], row[0])
    replaced = {key(r) for rows in summaries.values() for r in rows}
    want = summaries["new"] + [r for r in table("summary_store").fetchall() if key(r) not in replaced]
    assert {key(r) for r in summaries["old"]} - {key(r) for r in summaries["new"]}, "no partition is emptied"
    assert multiset(corrections.corrected_store(spark, sf001).collect()) == multiset(want)


def test_rerun_ranges_cover_each_late_partition_once(spark, sf001):
    late = file_queries.late_partitions_table(spark, sf001).collect()
    ranges = file_queries.rerun_ranges_table(spark, sf001).collect()
    covered = {}
    for r in ranges:
        for i in range((r.end_date - r.start_date).days + 1):
            assert (r.pais, r.start_date + dt.timedelta(i)) not in covered
            covered[r.pais, r.start_date + dt.timedelta(i)] = r
        assert r.partitions == (r.end_date - r.start_date).days + 1
        assert (r.pais, r.start_date - dt.timedelta(1)) not in {(x.pais, x.fecha_proceso) for x in late}
    assert set(covered) == {(x.pais, x.fecha_proceso) for x in late}
    for r in ranges:
        own = [x for x in late if covered[x.pais, x.fecha_proceso] is r]
        assert (r.late_lines, r.last_landed_at) == (sum(x.late_lines for x in own), max(x.last_landed_at for x in own))


def test_rerun_ranges_cross_months_and_end_at_gaps(spark):
    rows = [("GT", dt.date(2024, 12, 31), 1), ("GT", dt.date(2025, 1, 1), 2), ("GT", dt.date(2025, 1, 3), 4), ("gt", dt.date(2025, 1, 2), 8)]
    late = spark.createDataFrame([(*r, day(r[2])) for r in rows], "pais string, fecha_proceso date, late_lines long, last_landed_at timestamp")
    assert {tuple(r) for r in file_queries.rerun_ranges(late).collect()} == {
        ("GT", dt.date(2024, 12, 31), dt.date(2025, 1, 1), 2, 3, day(2)),
        ("GT", dt.date(2025, 1, 3), dt.date(2025, 1, 3), 1, 4, day(4)),
        ("gt", dt.date(2025, 1, 2), dt.date(2025, 1, 2), 1, 8, day(8)),
    }


def test_conditions_on_fields_do_not_parse_the_line_again(spark):
    lines = spark.createDataFrame([(1, 1, "header"), (1, 2, "GT,20250101,1,2,ZPRE,AA000001,1.50,3,ST")], "file_id long, line_no int, line string")
    summary = delivery_summary_with_key(parse_csv_lines(lines))
    assert summary.count() == 1
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
