"""Run requests against a one-run-at-a-time brute force, approximate reports against
exact counts, file reports against direct computation, and plan shape."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from cargotally.functions.dates import parse_yyyymmdd
from cargotally.operators.quality import QualityGateError
from cargotally.plans import file_queries, reports, run_requests
from cargotally.plans.job import run_delivery_job
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.summary import cleanse_deliveries, delivery_summary, summarize_deliveries
from cargotally.schema import SUMMARY_COLUMNS
from cargotally.sources.csv_lines import parse_csv_lines
from cargotally.sources.store import read_store, write_partitions_whole
from cargotally.tables import read_table


def rules_of(row) -> DeliveryRules:
    return DeliveryRules.resolve(
        start_date=row["start_date"],
        end_date=row["end_date"],
        country=row["country"],
        cs_to_st_factor=row["cs_to_st_factor"],
        routine_types=row["routine_types"],
        bonus_types=row["bonus_types"],
        dedup_keys=row["dedup_keys"],
        drop_duplicates=row["drop_duplicates"],
    )


def accepted_requests(spark, tables):
    params = read_table(spark, tables, "run_params")
    ok = {r["run_id"] for r in run_requests.validate_run_params(params).where("accepted").collect()}
    return sorted((r for r in params.collect() if r["run_id"] in ok), key=lambda r: (r["requested_at"], r["run_id"]))


def test_summaries_by_run_equal_each_run_alone(spark, sf0001):
    raw = read_table(spark, sf0001, "deliveries")
    got = run_requests.summaries_by_run_table(spark, sf0001)
    expected = None
    for row in accepted_requests(spark, sf0001):
        one = delivery_summary(raw, rules_of(row)).select(F.lit(row["run_id"]).alias("run_id"), *SUMMARY_COLUMNS)
        expected = one if expected is None else expected.unionByName(one)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_rows_are_not_shuffled_once_for_each_run(spark, sf0001):
    """Rows of overlapping runs are many times the input, and a month is a large share of it."""
    plan = run_requests.summaries_by_run_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(policy" in plan
    assert "hashpartitioning(_month" not in plan
    assert not re.search(r"hashpartitioning\(run_id#\w+, pais", plan)


def test_quality_report_reads_only_dates_that_a_run_can_count(spark, sf0001):
    """The scan of every dedup configuration whose key holds the date is bounded by its runs' dates."""
    plan = run_requests.quality_by_run_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "deliveries.parquet" in line]
    assert scans and all("GreaterThanOrEqual(fecha_proceso" in line for line in scans)


def test_applying_runs_never_stores_the_rows_of_all_runs(spark, sf0001, tmp_path, monkeypatch):
    """Overlapping runs have many times the rows of the store that they leave."""
    raw = read_table(spark, sf0001, "deliveries").where("pais = 'GT' AND fecha_proceso LIKE '2025030%'")
    kept, persist = [], type(raw).persist
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    log = run_requests.apply_runs_in_order(raw, read_table(spark, sf0001, "run_params"), f"{tmp_path}/store", f"{tmp_path}/log")
    assert log.where("status = 'applied'").count() > 1 and read_store(spark, f"{tmp_path}/store").count() > 0
    assert not [columns for columns in kept if "run_id" in columns]


def test_rejected_requests_give_reasons(spark, sf0001):
    out = {r["run_id"]: r for r in run_requests.run_params_validation_table(spark, sf0001).collect()}
    params = {r["run_id"]: r for r in read_table(spark, sf0001, "run_params").collect()}
    for run_id, r in out.items():
        p = params[run_id]
        if p["env"] not in ("prod", "develop"):
            assert r["reason"] == "unknown_env"
        if r["accepted"]:
            assert r["reason"] is None and r["start_date"] is not None
            assert r["country"] == (p["country"] or None)
        else:
            assert r["start_date"] is None and r["country"] is None
    assert any(r["reason"] == "bad_start_date" for r in out.values())


def test_run_sequence_equals_applying_runs_one_by_one(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "deliveries")
    store = str(tmp_path / "one-by-one")
    write_partitions_whole(read_table(spark, sf0001, "summary_store"), store)
    statuses = {}
    for row in accepted_requests(spark, sf0001):
        try:
            run_delivery_job(raw, store, rules_of(row))
            statuses[row["run_id"]] = "ran"
        except QualityGateError:
            statuses[row["run_id"]] = "failed_check"
    expected = sorted(map(tuple, read_store(spark, store).collect()), key=repr)
    got = sorted(map(tuple, run_requests.run_sequence_store(spark, sf0001).collect()), key=repr)
    assert got == expected
    assert "failed_check" in statuses.values()


def test_quality_report_matches_gate_per_run(spark, sf0001):
    raw = read_table(spark, sf0001, "deliveries")
    report = {r["run_id"]: r for r in run_requests.quality_by_run_table(spark, sf0001).collect()}
    for row in accepted_requests(spark, sf0001):
        rows = delivery_summary(raw, rules_of(row))
        counts = rows.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("total_unidades") <= 0).alias("a"),
        ).first()
        r = report[row["run_id"]]
        assert (r["rows"], r["total_positive"]) == (counts["n"], counts["a"])
        assert r["passed"] == (r["total_positive"] == r["parts_non_negative"] == r["total_covers_parts"] == 0)


def test_approximate_distinct_within_five_percent(spark, sf001):
    summary = reports.summary_of(spark, sf001)
    approx = reports.approx_distinct_materials(summary)
    exact = summary.groupBy("pais", "anio_proceso", "mes_proceso").agg(F.countDistinct("material_id").alias("exact"))
    for r in approx.join(exact, ["pais", "anio_proceso", "mes_proceso"]).collect():
        assert abs(r["materials_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    summary = reports.summary_of(spark, sf001)
    values = {}
    for r in summary.select("pais", "total_unidades").collect():
        values.setdefault(r["pais"], []).append(r["total_unidades"])
    for r in reports.approx_units_quantiles(summary).collect():
        xs = sorted(values[r["pais"]])
        n = len(xs)
        assert r["n"] == n and r["p50"] <= r["p95"]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_late_partitions_match_direct_computation(spark, sf001):
    log = read_table(spark, sf001, "delivery_file_log")
    landed = {r["file_id"]: r["landed_at"] for r in log.where("env = 'prod'").collect()}
    typed = parse_csv_lines(read_table(spark, sf001, "delivery_files"), keep=("file_id",)).collect()
    expected = {}
    for r in typed:
        if r["file_id"] not in landed or r["pais"] is None or r["fecha_proceso"] is None:
            continue
        text = r["fecha_proceso"]
        try:
            day = dt.date(int(text[:4]), int(text[4:6]), int(text[6:8])) if len(text) == 8 and text.isdigit() and text.isascii() else None
        except ValueError:
            day = None
        ts = landed[r["file_id"]]
        if day is None or day >= ts.date():
            continue
        e = expected.setdefault((day, r["pais"]), [0, set(), ts])
        e[0] += 1
        e[1].add(r["file_id"])
        e[2] = max(e[2], ts)
    got = {(r["fecha_proceso"], r["pais"]): r for r in file_queries.late_partitions_table(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (n, files, last) in expected.items():
        assert (got[k]["late_lines"], got[k]["files"], got[k]["last_landed_at"]) == (n, len(files), last)


def test_malformed_lines_on_built_rows(spark):
    # Made-up landed lines: header, good, short, long, padded integer, bad price, grouped price.
    text = [
        "pais,fecha,t,r,tipo,m,p,c,u",
        "GT,20250101,1,10,ZPRE,AA000001,2.50,2,CS",
        "GT,20250101,1,10,ZPRE,AA000001,2.50,2",
        "GT,20250101,1,10,ZPRE,AA000001,2.50,2,CS,x",
        "GT,20250101, 1,10,ZPRE,AA000001,2.50,2,CS",
        "GT,20250101,1,10,ZPRE,AA000001,abc,2,CS",
        'GT,20250101,1,10,ZPRE,AA000001,"12,50",2,CS',
        "",
    ]
    df = spark.createDataFrame([(5, i + 1, t) for i, t in enumerate(text)], "file_id bigint, line_no int, line string")
    got = {r["line_no"]: (r["fields"], r["problem"]) for r in file_queries.malformed_lines(df).collect()}
    assert got == {3: (8, "short"), 4: (10, "long"), 5: (9, "bad_integer"), 6: (9, "bad_price")}


def test_cleansing_ignores_row_order_and_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "deliveries")
    a = cleanse_deliveries(raw)
    b = cleanse_deliveries(raw.repartition(13).sortWithinPartitions(F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = cleanse_deliveries(a.withColumn("fecha_proceso", F.date_format("fecha_proceso", "yyyyMMdd")))
    assert again.exceptAll(a).count() == 0 and a.exceptAll(again).count() == 0


def test_summary_conserves_units(spark, sf001):
    raw = read_table(spark, sf001, "deliveries")
    cleansed = cleanse_deliveries(raw).where(
        F.col("fecha_proceso").between(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2025, 12, 31)))
        & F.col("tipo_entrega").isin("ZPRE", "ZVE1", "Z04", "Z05")
    )
    units = F.col("cantidad").cast("bigint") * F.when(F.col("unidad") == "CS", 20).otherwise(1)
    want = cleansed.agg(F.sum(units)).first()[0]
    got = delivery_summary(raw).agg(F.sum("total_unidades")).first()[0]
    assert got == want


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_filters(df) -> str:
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return next(line for line in text.splitlines() if line.startswith("PushedFilters"))


def test_summary_plan_shape(spark, sf001):
    df = delivery_summary(read_table(spark, sf001, "deliveries"))
    plan = physical_plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    # The plan's text is cut off after some filters, so the whole list is read from the scan.
    assert "GreaterThanOrEqual(fecha_proceso,20250101)" in scan_filters(df) and "IsNotNull(pais)" in scan_filters(df)


def test_top_k_pushes_limit_below_the_shuffle(spark, sf001):
    plan = physical_plan(reports.top_materials_by_country_table(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["delivery_summary", "cleanse"])
def test_odd_tables_run(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.exists(odd):
        pytest.skip("no odd tables beside the test data")
    raw = read_table(spark, odd, "deliveries")
    if name == "delivery_summary":
        df, keys = delivery_summary(raw), SUMMARY_COLUMNS[:6]
    else:
        df, keys = cleanse_deliveries(raw), ("pais", "fecha_proceso", "transporte", "ruta", "tipo_entrega", "material", "cantidad")
    assert df.count() == df.select(*keys).distinct().count()


def test_store_drift_matches_direct_comparison(spark, sf0001):
    from cargotally.plans import store_queries
    from cargotally.plans.summary import delivery_summary_with_key

    key = lambda r: (r["pais"], r["fecha_proceso"], r["transporte_id"], r["ruta_id"], r["material_id"], r["precio_unitario"])
    units = lambda r: (r["unidades_rutina"], r["unidades_bonificacion"], r["total_unidades"])
    stored = {key(r): r for r in read_table(spark, sf0001, "summary_store").collect()}
    new = {key(r): r for r in delivery_summary_with_key(read_table(spark, sf0001, "deliveries")).collect()}
    expected = {}
    for k in set(stored) | set(new):
        r = stored.get(k) or new.get(k)
        e = expected.setdefault((r["fecha_folder"], r["pais"]), [0, 0, 0, 0, 0, 0])
        e[0] += k in stored
        e[1] += k in new
        e[2] += k in stored and k not in new
        e[3] += k in new and k not in stored
        e[4] += k in stored and k in new and units(stored[k]) != units(new[k])
        e[5] += k in stored and k in new and units(stored[k]) == units(new[k])
    got = {(r["fecha_folder"], r["pais"]): list(r)[2:] for r in store_queries.store_drift_table(spark, sf0001).collect()}
    assert got == expected


def test_resend_check_with_resends_matches_reference_sql(spark):
    from cargotally.plans.file_queries_sql import RESEND_CHECK_SQL
    from tests.conftest import assert_same_rows

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = file_queries.resend_check_table(spark, tables)
    assert df.count() > 0
    assert_same_rows(df, tables, RESEND_CHECK_SQL)


def test_date_range_reaches_the_scan_unless_dedup_ignores_dates(spark, sf0001):
    raw = read_table(spark, sf0001, "deliveries")
    month = DeliveryRules().with_range("2025-03-01", "2025-03-31")
    plan = delivery_summary(raw, month)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(fecha_proceso,20250301)" in plan
    unfiltered = summarize_deliveries(cleanse_deliveries(raw, month), month)
    assert sorted(map(repr, delivery_summary(raw, month).collect())) == sorted(map(repr, unfiltered.collect()))
    by_route = DeliveryRules.resolve(start_date="2025-03-01", end_date="2025-03-31", dedup_keys=["pais", "ruta"])
    assert "20250301)" not in delivery_summary(raw, by_route)._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[-1]


def test_route_concentration_shares(spark):
    rows = [("GT", 1, 60), ("GT", 2, 15), ("GT", 2, 15), ("GT", 3, 10), ("HN", 1, 5), ("HN", None, 5)]
    summary = spark.createDataFrame(rows, "pais string, ruta_id int, total_unidades long")
    got = {(r["pais"], r["ruta_id"]): tuple(r)[2:] for r in reports.route_concentration(summary).collect()}
    assert got == {
        ("GT", 1): (1, 1, 60, 0.25, 0.6, 0.6),
        ("GT", 2): (2, 2, 30, 0.5, 0.3, 0.9),
        ("GT", 3): (3, 1, 10, 0.25, 0.1, 1.0),
        ("HN", None): (1, 1, 5, 0.5, 0.5, 0.5),
        ("HN", 1): (2, 1, 5, 0.5, 0.5, 1.0),
    }


def test_resends_by_sender(spark):
    log = spark.createDataFrame(
        [(1, "a", None), (2, "a", 1), (2, "a", 1), (3, None, 1), (4, "b", 9)], "file_id long, sender string, resend_of long"
    )
    lines = spark.createDataFrame(
        [(1, 1, "x"), (1, 2, "y"), (2, 1, "x"), (2, 2, "y"), (3, 1, "y"), (3, 2, "x")], "file_id long, line_no int, line string"
    )
    corrected_log = spark.createDataFrame([(1, "b", 1), (2, "b", 1)], log.schema)
    corrected = spark.createDataFrame([(1, 1, "x"), (1, 2, "y\r"), (2, 1, "x"), (2, 2, "y")], lines.schema)
    got = file_queries.resends_by_sender(log, lines, corrected_log, corrected).collect()
    assert {tuple(r) for r in got} == {("a", 2, 1, 0), (None, 1, 1, 1), ("b", 3, 3, 1)}


def test_dates_are_read_without_a_pattern_parser(spark):
    # Made-up texts: only eight digits that form a real date are dates.
    texts = ["20240229", "20230229", "2025011 ", "2025011T", " 2025011", "+2025011", "2025-1-1", "20251301", "2025011", None]
    dated = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_yyyymmdd("t").alias("d"))
    assert {r["t"] for r in dated.where("d is not null").collect()} == {"20240229"}
    assert "gettimestamp" not in dated._jdf.queryExecution().analyzed().toString().lower()


def test_levels_are_expanded_only_after_items_are_counted(spark):
    day = dt.date(2025, 1, 1)
    # Made-up summary rows: a product and a transport that occur on several routes and in several countries.
    rows = [("GT", 1, 1, "A", 7, 1), ("GT", 2, 1, "A", 7, 2), ("SV", 1, 2, "A", 8, 4), ("SV", 1, 2, "B", 7, 8), ("GT", 1, 1, "A", 9, 16)]
    schema = "pais string, ruta_id int, mes_proceso int, material_id string, transporte_id int, total_unidades bigint"
    summary = spark.createDataFrame(rows, schema).withColumns(
        {"fecha_proceso": F.lit(day), "unidades_rutina": F.col("total_unidades"), "unidades_bonificacion": F.lit(0).cast("bigint")}
    )
    levels = reports.units_by_level(summary)
    want = set()
    for keep in itertools.product((True, False), repeat=3):
        groups = {}
        for row in rows:
            groups.setdefault(tuple(v if k else None for v, k in zip(row[:3], keep)), []).append(row)
        for key, found in groups.items():
            total = sum(r[5] for r in found)
            want.add((*key, total, 0, total, len({r[3] for r in found}), len({r[4] for r in found})))
    got = [tuple(r) for r in levels.collect()]
    assert set(got) == want and len(got) == len(want)
    # A plan is written from its end to its start.
    plan = levels._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1 and plan.index("Expand") < plan.index("Window")
