"""How many distinct products went out in any date range, from stored daily sketches.

Distinct counts of days do not add up, but sketches of them merge.  One small sketch for
each date and country is stored once; every later question reads only these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.functions.dates import date_literal
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.run_requests import validate_run_params
from cargotally.plans.summary import delivery_summary
from cargotally.sources.workspace import new_work_dir
from cargotally.tables import read_table

# Base-2 logarithm of a sketch's registers: a standard error of about 0.7 %, at 16 KB at most.
SKETCH_SIZE = 14
ALL_DATES = DeliveryRules().with_range(dt.date(1, 1, 1), dt.date(9999, 12, 31))


def store_daily_products(summary: DataFrame, path: str, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Write ``fecha_proceso, pais, products`` (a sketch of the distinct products) to ``path``, once
    for each date and country of ``summary``, and return the stored table."""
    sketches = summary.groupBy("fecha_proceso", "pais").agg(F.hll_sketch_agg("material_id", F.lit(sketch_size)).alias("products"))
    sketches.write.parquet(path)
    return summary.sparkSession.read.schema("fecha_proceso date, pais string, products binary").parquet(path)


def products_by_range(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """``run_id, partitions, products_estimate`` for each row of ``ranges`` (``run_id, start_date,
    end_date, country``; both dates included, a NULL country means all).

    ``partitions`` counts the stored dates and countries in the range.  A reversed or empty range
    gives 0 and 0.
    """
    first, last = daily.agg(F.min("fecha_proceso"), F.max("fecha_proceso")).first()
    asked = ranges.select("run_id", "country", F.greatest("start_date", date_literal(first)).alias("low"), F.least("end_date", date_literal(last)).alias("high"))
    # Ranges become single dates, no more than are stored, so that they join by date.
    dates = asked.where("low <= high").select("run_id", "country", F.explode(F.sequence("low", "high")).alias("fecha_proceso"))
    met = dates.join(daily, "fecha_proceso").where("country is null or country = pais")
    merged = met.groupBy("run_id").agg(F.count("*").alias("partitions"), F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double").alias("products_estimate"))
    return ranges.select("run_id").join(merged, "run_id", "left").na.fill(0)


def products_by_range_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct products of every accepted run request's range and country."""
    summary = delivery_summary(read_table(spark, tables_dir, "deliveries"), ALL_DATES)
    daily = store_daily_products(summary, new_work_dir(spark, "daily-products"))
    accepted = validate_run_params(read_table(spark, tables_dir, "run_params")).where("accepted")
    return products_by_range(daily, accepted)
