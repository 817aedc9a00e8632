"""Distinct products from stored sketches against exact numbers."""

from __future__ import annotations

import datetime as dt

import pytest

from cargotally.plans.product_ranges import ALL_DATES, products_by_range, products_by_range_table, store_daily_products
from cargotally.plans.run_requests import validate_run_params
from cargotally.plans.summary import delivery_summary
from cargotally.tables import read_table


def test_estimates_are_within_five_percent(spark, sf001):
    summary = delivery_summary(read_table(spark, sf001, "deliveries"), ALL_DATES).select("fecha_proceso", "pais", "material_id").collect()
    got = {r.run_id: r for r in products_by_range_table(spark, sf001).collect()}
    runs = validate_run_params(read_table(spark, sf001, "run_params")).where("accepted").collect()
    assert len(got) == len(runs)
    for run in runs:
        rows = [r for r in summary if run.start_date <= r.fecha_proceso <= run.end_date and run.country in (None, r.pais)]
        assert got[run.run_id].partitions == len({(r.fecha_proceso, r.pais) for r in rows})
        assert got[run.run_id].products_estimate == pytest.approx(len({r.material_id for r in rows}), rel=0.05)


def test_empty_and_reversed_ranges_have_no_products(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    summary = spark.createDataFrame([(day, "GT", "A"), (day, "HN", "A"), (day, "HN", "B")], "fecha_proceso date, pais string, material_id string")
    ranges = spark.createDataFrame([(1, day, day, None), (2, dt.date(2025, 1, 2), day, None), (3, day, day, "SV"), (4, dt.date(1, 1, 1), dt.date(9999, 12, 31), "GT")], "run_id long, start_date date, end_date date, country string")
    found = products_by_range(store_daily_products(summary, str(tmp_path / "some")), ranges).collect()
    assert {r.run_id: (r.partitions, round(r.products_estimate)) for r in found} == {1: (2, 2), 2: (0, 0), 3: (0, 0), 4: (1, 1)}
    nothing = products_by_range(store_daily_products(summary.limit(0), str(tmp_path / "none")), ranges).collect()
    assert {(r.partitions, r.products_estimate) for r in nothing} == {(0, 0.0)}
