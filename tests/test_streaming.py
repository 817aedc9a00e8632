"""Streaming jobs resume from saved progress and end equal to the batch result.

The landing log is split into one parquet file per logged file, in landing order, so
the stream sees files arrive; the first run sees only the first half, the second run
(same checkpoint) sees the rest.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cargotally.plans.file_queries_sql import HOURLY_LANDING_COUNTS_SQL
from cargotally.plans.store_queries import production_lines
from cargotally.plans.summary import cleanse_deliveries, delivery_summary_with_key
from cargotally.schema import STORE_COLUMNS
from cargotally.sources.csv_lines import parse_csv_lines
from cargotally.sources.store import read_store
from cargotally.streaming.ingest import accepted_lines, merge_files, read_cleansed, run_ingest, streamed_cleansed_lines_table
from cargotally.streaming.landing import hourly_landing_counts_table, run_landing_monitor
from cargotally.tables import read_table
from tests.conftest import duck_rows, multiset


def stage_log(spark, tables_dir, folder, first_half: bool):
    """Write landing-log rows as one parquet file per row, half of them at a time."""
    table = read_table(spark, tables_dir, "delivery_file_log")
    log = sorted(table.collect(), key=lambda r: (r["landed_at"], r["file_id"]))
    half = len(log) // 2
    part = list(enumerate(log))[:half] if first_half else list(enumerate(log))[half:]
    os.makedirs(folder, exist_ok=True)
    for i, row in part:
        land_file(spark, spark.createDataFrame([row], table.schema), folder, f"landing-{i:05d}.parquet")


def land_file(spark, df, folder, name):
    """Write one parquet file and move it into the watched folder under ``name``."""
    staging = f"{folder}-staging/{name}"
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, name))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory, sf0001):
    root = tmp_path_factory.mktemp("stream")
    return str(root), sf0001


def test_ingest_resumes_and_equals_batch_cleansing(spark, staged):
    root, tables = staged
    log_dir, cleansed, ckpt = f"{root}/log-a", f"{root}/cleansed", f"{root}/ckpt-a"
    lines = read_table(spark, tables, "delivery_files")
    stage_log(spark, tables, log_dir, first_half=True)
    run_ingest(spark, log_dir, lines, cleansed, ckpt, max_files_per_trigger=1)
    stage_log(spark, tables, log_dir, first_half=False)
    run_ingest(spark, log_dir, lines, cleansed, ckpt, max_files_per_trigger=2)
    run_ingest(spark, log_dir, lines, cleansed, ckpt)
    expected = cleanse_deliveries(parse_csv_lines(production_lines(spark, tables)))
    assert sorted_rows(read_cleansed(spark, cleansed)) == sorted_rows(expected)


def test_streamed_summary_equals_batch_summary(spark, staged):
    root, tables = staged
    log_dir, ckpt = f"{root}/log-b", f"{root}/ckpt-b"
    lines = read_table(spark, tables, "delivery_files")
    stage_log(spark, tables, log_dir, first_half=True)
    run_ingest(spark, log_dir, lines, f"{root}/c-b", ckpt, store_path=f"{root}/store-b")
    stage_log(spark, tables, log_dir, first_half=False)
    run_ingest(spark, log_dir, lines, f"{root}/c-b", ckpt, store_path=f"{root}/store-b", max_files_per_trigger=1)
    expected = delivery_summary_with_key(parse_csv_lines(production_lines(spark, tables))).select(*STORE_COLUMNS)
    assert sorted_rows(read_store(spark, f"{root}/store-b")) == sorted_rows(expected)


def test_replayed_batch_restores_partitions_lost_in_a_stopped_replacement(spark, staged, tmp_path):
    root, tables = staged
    lines = read_table(spark, tables, "delivery_files")
    files = [r.file_id for r in production_lines(spark, tables).select("file_id").distinct().orderBy("file_id").collect()]
    halves = [spark.createDataFrame([(i,) for i in part], "file_id long") for part in (files[::2], files[1::2])]
    accepted, cleansed, store = (str(tmp_path / name) for name in ("accepted", "cleansed", "store"))
    for batch_id, half in enumerate(halves):
        merge_files(spark, half, batch_id, lines, accepted, cleansed, store)
    # The stop: old partitions are gone from both tables, the new ones have not arrived.
    os.rename(cleansed, f"{cleansed}-gone")
    os.rename(store, f"{store}-gone")
    merge_files(spark, halves[1], 1, lines, accepted, cleansed, store)
    touched = accepted_lines(spark, accepted, 1).select("fecha_proceso", "pais").distinct()
    expected = cleanse_deliveries(parse_csv_lines(production_lines(spark, tables)))
    expected = expected.join(touched, ["fecha_proceso", "pais"], "left_semi").select(*expected.columns)
    assert sorted_rows(read_cleansed(spark, cleansed)) == sorted_rows(expected)
    summary = delivery_summary_with_key(parse_csv_lines(production_lines(spark, tables))).select(*STORE_COLUMNS)
    summary = summary.join(touched, ["fecha_proceso", "pais"], "left_semi").select(*STORE_COLUMNS)
    assert sorted_rows(read_store(spark, store)) == sorted_rows(summary)


def test_landing_monitor_resumes_without_recounting(spark, staged):
    root, tables = staged
    log_dir, out, ckpt = f"{root}/log-c", f"{root}/hourly", f"{root}/ckpt-c"
    lines = read_table(spark, tables, "delivery_files")
    stage_log(spark, tables, log_dir, first_half=True)
    run_landing_monitor(spark, log_dir, lines, out, ckpt, max_files_per_trigger=1)
    stage_log(spark, tables, log_dir, first_half=False)
    run_landing_monitor(spark, log_dir, lines, out, ckpt)
    # Logging a file twice must not count it twice.
    first = sorted(os.listdir(log_dir))[0]
    land_file(spark, spark.read.parquet(os.path.join(log_dir, first)), log_dir, "zz-repeat.parquet")
    run_landing_monitor(spark, log_dir, lines, out, ckpt)
    cols, rows = duck_rows(tables, HOURLY_LANDING_COUNTS_SQL)
    got = spark.read.parquet(out)
    assert multiset(got.collect(), cols) == multiset(rows)
    assert got.where(F.col("files") <= 0).count() == 0


def test_streams_read_a_log_stored_as_a_folder_of_files(spark, tmp_path, sf0001):
    """A large log is a folder of part files, a small one may be a single file."""
    for name in ("delivery_file_log", "delivery_files"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    cols, rows = duck_rows(sf0001, HOURLY_LANDING_COUNTS_SQL)
    assert multiset(hourly_landing_counts_table(spark, str(tmp_path)).collect(), cols) == multiset(rows)
    whole, split = (sorted_rows(streamed_cleansed_lines_table(spark, d)) for d in (sf0001, str(tmp_path)))
    assert whole and split == whole
