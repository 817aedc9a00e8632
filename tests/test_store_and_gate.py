"""The quality gate and the partition-replacing store, on small rows built here."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cargotally.operators.quality import (
    QualityGateError,
    enforce_quality_gate,
    first_failure,
    violation_counts,
)
from cargotally.plans.job import publish, run_delivery_job, run_monthly_backfill
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.summary import delivery_summary_with_key
from cargotally.schema import STORE_COLUMNS, STORE_SCHEMA
from cargotally.sources.csv_lines import read_delivery_csv
from cargotally.sources.store import (
    plain_layout_folders,
    read_plain_layout,
    read_store,
    write_partitions,
)
from tests.test_golden import GOLDEN_CSV

PARTS = "unidades_rutina bigint, unidades_bonificacion bigint, total_unidades bigint"


def test_violation_counts_and_gate_order(spark):
    rows = [(5, 0, 5), (2, 1, 9), (None, 0, None), (0, 0, 0), (-2, 0, -2), (3, -1, 2), (4, 4, 7)]
    df = spark.createDataFrame(rows, PARTS)
    counts = violation_counts(df).first().asDict()
    assert counts == {"total_positive": 2, "parts_non_negative": 2, "total_covers_parts": 1}
    assert [tuple(r) for r in first_failure(df).collect()] == [("total_positive", 2)]
    with pytest.raises(QualityGateError) as err:
        enforce_quality_gate(df)
    assert err.value.rule == "total_positive" and err.value.violations == 2
    empty = spark.createDataFrame([], PARTS)
    assert enforce_quality_gate(empty) == {"total_positive": 0, "parts_non_negative": 0, "total_covers_parts": 0, "rows": 0}
    assert first_failure(empty).count() == 0


@pytest.fixture()
def golden(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(GOLDEN_CSV)
    return read_delivery_csv(spark, str(path))


def rows_by_partition(df):
    return Counter((r["fecha_folder"], r["pais"]) for r in df.collect())


@pytest.mark.parametrize("layout", ["partitioned", "plain"])
def test_partition_replacement_sequence(spark, tmp_path, golden, layout):
    store = str(tmp_path / "store")
    read = (lambda: read_store(spark, store)) if layout == "partitioned" else (lambda: read_plain_layout(spark, store))

    run_delivery_job(golden, store, layout=layout)
    first = read()
    assert first.columns == list(STORE_COLUMNS)
    assert rows_by_partition(first) == {("20250101", "GT"): 2, ("20250615", "HN"): 1, ("20251231", "SV"): 2}
    snapshot = sorted(map(tuple, first.collect()), key=repr)

    run_delivery_job(golden, store, layout=layout)
    assert sorted(map(tuple, read().collect()), key=repr) == snapshot

    one_line = golden.limit(1)
    run_delivery_job(one_line, store, DeliveryRules(country="GT"), layout=layout)
    after = read()
    gt = after.where((F.col("pais") == "GT") & (F.col("fecha_folder") == "20250101")).collect()
    assert len(gt) == 1 and gt[0]["total_unidades"] == 40
    assert rows_by_partition(after)[("20251231", "SV")] == 2

    as_ec = one_line.withColumn("pais", F.lit("EC"))
    run_delivery_job(as_ec, store, DeliveryRules(country="EC"), layout=layout)
    assert rows_by_partition(read())[("20250101", "EC")] == 1
    assert rows_by_partition(read())[("20250101", "GT")] == 1

    before = sorted(map(tuple, read().collect()), key=repr)
    run_delivery_job(golden, store, DeliveryRules().with_range("2030-01-01", "2030-12-31"), layout=layout)
    assert sorted(map(tuple, read().collect()), key=repr) == before

    with pytest.raises(QualityGateError):
        run_delivery_job(golden, store, DeliveryRules(cs_to_st_factor=-1), layout=layout)
    assert sorted(map(tuple, read().collect()), key=repr) == before


def test_plain_layout_folders_have_no_key_prefix(spark, tmp_path, golden):
    store = str(tmp_path / "plain")
    run_delivery_job(golden, store, layout="plain")
    assert sorted(os.listdir(store)) == ["20250101", "20250615", "20251231"]
    assert os.listdir(os.path.join(store, "20250101")) == ["GT"]
    listing = {r["folder"]: r["rows"] for r in plain_layout_folders(spark, store).collect()}
    assert listing == {"20250101/GT": 2, "20250615/HN": 1, "20251231/SV": 2}


def test_partitioned_layout_uses_key_value_folders(spark, tmp_path, golden):
    store = str(tmp_path / "kv")
    run_delivery_job(golden, store)
    assert "fecha_folder=20250101" in os.listdir(store)
    assert "pais=GT" in os.listdir(os.path.join(store, "fecha_folder=20250101"))


def test_date_only_partitions_replace_whole_dates(spark, tmp_path, golden):
    store = str(tmp_path / "by-date")
    run_delivery_job(golden, store, keys=("fecha_folder",))
    as_sv = golden.limit(1).withColumn("pais", F.lit("SV"))
    run_delivery_job(as_sv, store, DeliveryRules(country="SV"), keys=("fecha_folder",))
    day = read_store(spark, store).where(F.col("fecha_folder") == "20250101").collect()
    assert {r["pais"] for r in day} == {"SV"}


def test_rerun_after_partial_write_matches_clean_run(spark, tmp_path, golden):
    clean, broken = str(tmp_path / "clean"), str(tmp_path / "broken")
    run_delivery_job(golden, clean)
    new_rows = delivery_summary_with_key(golden)
    # A stopped run: one partition written, another only half written.
    write_partitions(new_rows.where(F.col("pais") == "HN"), broken)
    write_partitions(new_rows.where((F.col("pais") == "GT") & (F.col("precio_unitario") > 1)), broken)
    run_delivery_job(golden, broken)
    assert sorted(map(tuple, read_store(spark, broken).collect()), key=repr) == sorted(
        map(tuple, read_store(spark, clean).collect()), key=repr
    )


def test_reading_a_folder_without_data_gives_no_rows(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    df = read_store(spark, str(empty))
    assert df.columns == list(STORE_COLUMNS) and df.count() == 0
    assert read_store(spark, str(tmp_path / "absent")).count() == 0


def test_fecha_folder_reads_back_as_text(spark, tmp_path, golden):
    store = str(tmp_path / "s")
    run_delivery_job(golden, store)
    df = read_store(spark, store)
    assert df.schema == STORE_SCHEMA
    assert {r["fecha_folder"] for r in df.collect()} == {"20250101", "20250615", "20251231"}


def test_monthly_backfill_equals_one_yearly_run(spark, tmp_path, golden):
    yearly, monthly = str(tmp_path / "y"), str(tmp_path / "m")
    run_delivery_job(golden, yearly)
    run_monthly_backfill(golden, monthly)
    assert sorted(map(tuple, read_store(spark, monthly).collect()), key=repr) == sorted(
        map(tuple, read_store(spark, yearly).collect()), key=repr
    )


def test_publish_writes_nothing_when_the_gate_fails(spark, tmp_path, golden):
    store = str(tmp_path / "never")
    bad = delivery_summary_with_key(golden, DeliveryRules(bonus_types=("Z04", "Z05", "ZVE1")))
    with pytest.raises(QualityGateError) as err:
        publish(bad, store)
    assert err.value.rule == "total_covers_parts"
    assert not os.path.exists(store)


def test_plain_layout_listing_decodes_folder_names(spark, tmp_path, golden):
    # Made-up country values with a space, an accent and a plus sign.
    odd = golden.limit(1).withColumn("pais", F.lit("El Salvador + Occidente ñ"))
    store = str(tmp_path / "plain-odd")
    run_delivery_job(odd, store, DeliveryRules(country="El Salvador + Occidente ñ"), layout="plain")
    folders = [r["folder"] for r in plain_layout_folders(spark, store).collect()]
    assert folders == ["20250101/El Salvador + Occidente ñ"]
    assert os.listdir(os.path.join(store, "20250101")) == ["El Salvador + Occidente ñ"]
