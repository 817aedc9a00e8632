"""Reports over the default summary: daily, monthly and per-route totals, top products,
approximate distinct counts and quantiles, price splits, and the invariant checks run
on deliberately wrong parameters.

All are aggregates over the summary; top-k per country uses a ranked window whose
limit Spark pushes below the shuffle (a per-partition top-k first), so a country with
very many products never sends them all to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotally.operators.quality import first_failure, violation_counts, summary_rules
from cargotally.plans.rules import DEFAULT_END, DEFAULT_START, DeliveryRules
from cargotally.plans.summary import delivery_summary
from cargotally.tables import read_table

# Relative standard deviation asked of the distinct-count sketch; the report promises
# every estimate within 5% of the exact count, five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def summary_of(spark: SparkSession, tables_dir: str, rules: DeliveryRules | None = None) -> DataFrame:
    raw = read_table(spark, tables_dir, "deliveries")
    return delivery_summary(raw, rules or DeliveryRules())


def country_daily_units(summary: DataFrame) -> DataFrame:
    """Per country and day: active transports, routes, products and unit totals."""
    return summary.groupBy("pais", "fecha_proceso").agg(
        F.countDistinct("transporte_id").alias("transports"),
        F.countDistinct("ruta_id").alias("routes"),
        F.countDistinct("material_id").alias("materials"),
        F.sum("unidades_rutina").alias("routine"),
        F.sum("unidades_bonificacion").alias("bonus"),
        F.sum("total_unidades").alias("total"),
    )


def top_materials_by_country(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units per country, ties by product code ascending."""
    per_material = summary.groupBy("pais", "material_id").agg(
        F.sum("total_unidades").alias("total_unidades"),
        F.sum("unidades_bonificacion").alias("bonus"),
    )
    order = Window.partitionBy("pais").orderBy(F.col("total_unidades").desc(), F.col("material_id").asc())
    ranked = per_material.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("pais", "rank", "material_id", "total_unidades", "bonus")


def route_monthly_units(summary: DataFrame) -> DataFrame:
    """Per country, route and month: active transports and days, total and bonus units."""
    return summary.groupBy("pais", "ruta_id", "anio_proceso", "mes_proceso").agg(
        F.countDistinct("transporte_id").alias("transports"),
        F.countDistinct("fecha_proceso").alias("days"),
        F.sum("total_unidades").alias("total"),
        F.sum("unidades_bonificacion").alias("bonus"),
    )


def route_concentration(summary: DataFrame) -> DataFrame:
    """Per country, its routes by units (ties by route id) with their shares of the country's
    rows and units, and the share of all units down to each route."""
    routes = summary.groupBy("pais", "ruta_id").agg(F.count("*").alias("rows"), F.sum("total_unidades").alias("units"))
    country = Window.partitionBy("pais")
    order = country.orderBy(F.desc("units"), "ruta_id")
    running = F.sum("units").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    all_units = F.sum("units").over(country)
    return routes.select(
        "pais",
        "ruta_id",
        F.row_number().over(order).alias("position"),
        "rows",
        "units",
        (F.col("rows") / F.sum("rows").over(country)).alias("row_share"),
        (F.col("units") / all_units).alias("unit_share"),
        (running / all_units).alias("cumulative_share"),
    )


def route_concentration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_concentration(summary_of(spark, tables_dir))


def monthly_units_by_country(summary: DataFrame) -> DataFrame:
    """Per month and country: rows, unit totals, bonus rows and the bonus share of units."""
    out = summary.groupBy("anio_proceso", "mes_proceso", "pais").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("unidades_rutina").alias("routine"),
        F.sum("unidades_bonificacion").alias("bonus"),
        F.sum("total_unidades").alias("total"),
        F.count_if(F.col("es_bonificada")).cast("bigint").alias("bonified_rows"),
    )
    share = F.when(F.col("total") != 0, F.col("bonus").cast("double") / F.col("total").cast("double"))
    return out.withColumn("bonus_share", share)


def approx_distinct_materials(summary: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per country and month: an HyperLogLog++ estimate of distinct products, and rows."""
    return summary.groupBy("pais", "anio_proceso", "mes_proceso").agg(
        F.approx_count_distinct("material_id", rsd).cast("double").alias("materials_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_units_quantiles(summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per country: row count and approximate median and 95th percentile of row totals."""
    q = F.percentile_approx("total_unidades", [0.5, 0.95], accuracy)
    return (
        summary.groupBy("pais")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("pais", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def price_variants(summary: DataFrame) -> DataFrame:
    """Groups of (country, day, transport, route, product) split over several prices."""
    keys = ["pais", "fecha_proceso", "transporte_id", "ruta_id", "material_id"]
    return (
        summary.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("prices"),
            F.min("precio_unitario").alias("min_price"),
            F.max("precio_unitario").alias("max_price"),
            F.max(F.col("precio_unitario").isNull()).alias("has_null_price"),
            F.sum("total_unidades").alias("total_unidades"),
        )
        .where(F.col("prices") > 1)
    )


def single_rule_violations(summary: DataFrame, rule_name: str) -> DataFrame:
    """One row: ``violations``, the count of rows breaking the named invariant."""
    rules = [r for r in summary_rules() if r.name == rule_name]
    if not rules:
        raise ValueError(f"unknown rule {rule_name!r}")
    return violation_counts(summary, rules).select(F.col(rule_name).alias("violations"))


# Parameter sets that make the invariants fail, to exercise the checks on real rows.
NEGATIVE_CASE_FACTOR = DeliveryRules(cs_to_st_factor=-1)
OVERLAPPING_TYPES = DeliveryRules(bonus_types=("Z04", "Z05", "ZVE1"))


def _report(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(summary_of(spark, tables_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


country_daily_units_table = _report(country_daily_units)
top_materials_by_country_table = _report(top_materials_by_country)
route_monthly_units_table = _report(route_monthly_units)
monthly_units_by_country_table = _report(monthly_units_by_country)
approx_distinct_materials_table = _report(approx_distinct_materials)
approx_units_quantiles_table = _report(approx_units_quantiles)
price_variants_table = _report(price_variants)


def positive_total_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a non-positive total when cases are counted with factor -1."""
    return single_rule_violations(summary_of(spark, tables_dir, NEGATIVE_CASE_FACTOR), "total_positive")


def negative_part_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a negative routine or bonus part when cases are counted with factor -1."""
    return single_rule_violations(summary_of(spark, tables_dir, NEGATIVE_CASE_FACTOR), "parts_non_negative")


def total_below_parts_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose total is below routine plus bonus when ZVE1 is in both categories."""
    return single_rule_violations(summary_of(spark, tables_dir, OVERLAPPING_TYPES), "total_covers_parts")


def gate_outcome_with_negative_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's outcome on a run with factor -1: the first failing rule and its count."""
    return first_failure(summary_of(spark, tables_dir, NEGATIVE_CASE_FACTOR))


def material_price_periods(summary: DataFrame) -> DataFrame:
    """Per country, product and unit price: the first and last process date at that
    price, the summary rows and the units, to audit price changes and stale prices."""
    return summary.groupBy("pais", "material_id", "precio_unitario").agg(
        F.min("fecha_proceso").alias("first_date"),
        F.max("fecha_proceso").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_unidades").alias("total_unidades"),
    )


material_price_periods_table = _report(material_price_periods)


def daily_volume(summary: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, weeks: int = 4) -> DataFrame:
    """Per country and date from ``start`` to ``end``, dates without deliveries included: its units
    (``total``), the median of the same weekday in up to ``weeks`` weeks before (``usual``), and
    ``ratio``, the one over the other.

    Near 0 a file may be missing, near 2 one may have been counted twice.  Only dates in the range
    are looked back on; ``usual`` is NULL without any, and ``ratio`` if it is NULL or 0.
    """
    units = summary.groupBy("pais", "fecha_proceso").agg(F.sum("total_unidades").alias("total"))
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("fecha_proceso")
    days = units.select("pais").distinct().select("pais", calendar)
    full = days.join(units, ["pais", "fecha_proceso"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    # One row for each date, so a country is a short list.
    country = Window.partitionBy("pais").orderBy("fecha_proceso")
    before = F.array_sort(F.array_compact(F.array(*(F.lag("total", 7 * week).over(country) for week in range(1, weeks + 1)))))
    n = F.size("_before")
    middle = (F.get("_before", F.floor((n - 1) / 2).cast("int")) + F.get("_before", F.floor(n / 2).cast("int"))) / 2
    usual = full.withColumn("_before", before).select("pais", "fecha_proceso", "total", F.when(n > 0, middle).alias("usual"))
    return usual.withColumn("ratio", F.when(F.col("usual") != 0, F.col("total") / F.col("usual")))


def units_by_level(summary: DataFrame) -> DataFrame:
    """Units and the exact numbers of products and transports for every subset of country, route and
    month, down to none, the grand total.  NULL in one of the three columns means all.

    Each product and transport is first kept once for each country, route and month.  With its rows
    sorted, it is new at a level where the level's columns differ from the row before, so three
    sorts mark the rows to count at all eight levels.  Only the sums of these marks are rolled up.
    """
    level = ["pais", "ruta_id", "mes_proceso"]
    units = {"routine": "unidades_rutina", "bonus": "unidades_bonificacion", "total": "total_unidades"}
    # Units stay with the product alone, so that they are summed once.
    product = F.struct(F.lit(True).alias("is_product"), F.col("material_id").alias("item"), *(F.col(c).alias(n) for n, c in units.items()))
    transport = F.struct(F.lit(False).alias("is_product"), F.col("transporte_id").cast("string").alias("item"), *(F.lit(None).cast("bigint").alias(n) for n in units))
    items = summary.select(*level, F.inline(F.array(product, transport)))
    once = items.groupBy("item", "is_product", *level).agg(*(F.sum(n).alias(n) for n in units))

    # Each subset of the columns is the beginning of one of these orders.
    marks = {}
    for order in (level, [*level[1:], level[0]], [level[2], *level[:2]]):
        sorted_items = Window.partitionBy("item", "is_product").orderBy(*order)
        before = {c: f"_{c}_by_{order[0]}" for c in order}
        first = f"_first_by_{order[0]}"
        once = once.withColumns({name: F.lag(c).over(sorted_items) for c, name in before.items()} | {first: F.row_number().over(sorted_items) == 1})
        new = F.col(first)
        marks[()] = new
        for i, column in enumerate(order):
            new = new | ~F.col(column).eqNullSafe(F.col(before[column]))
            marks[tuple(c for c in level if c in order[: i + 1])] = new
    names = {subset: "_".join(("new", *subset)) for subset in marks}
    counted = once.groupBy(*level, "is_product").agg(
        *(F.sum(n).alias(n) for n in units), *(F.count_if(mark).alias(names[subset]) for subset, mark in marks.items())
    )
    # Two rows for each country, route and month are left to roll up.
    of = {"products": F.col("is_product"), "transports": ~F.col("is_product")}
    rolled = counted.cube(*level).agg(
        F.grouping_id().alias("_level"),
        *(F.sum(n).alias(n) for n in units),
        *(F.sum(F.when(kind, F.col(name))).alias(f"{items}_{name}") for items, kind in of.items() for name in names.values()),
    )

    def at_level(items: str) -> Column:
        found = F.lit(None).cast("bigint")
        for subset, name in names.items():
            # The grouping id has a bit for each column that is summed over, the first one highest.
            number = sum(4 >> i for i, column in enumerate(level) if column not in subset)
            found = F.when(F.col("_level") == number, F.col(f"{items}_{name}")).otherwise(found)
        return found.alias(items)

    return rolled.select(*level, *units, at_level("products"), at_level("transports"))


def prices_in_force(summary: DataFrame) -> DataFrame:
    """Each summary row's price beside the last earlier price of its product in its country.

    ``price_in_force`` is the price above 0 with the most units (ties: the lowest) on the latest
    earlier date that has one, ``priced_on``.  ``status`` is ``unpriced`` (the row has no price above
    0), ``first`` (none is in force), ``same``, ``returned`` (another one, which the product had on an
    earlier date) or ``new``.

    The search runs over one row for each product, date and price, so a product that fills much of
    the table is still a short list.
    """
    product, price = ["pais", "material_id"], F.col("precio_unitario")
    daily = summary.groupBy(*product, "fecha_proceso", "precio_unitario").agg(F.sum("total_unidades").alias("units"))
    first_on = F.min("fecha_proceso").over(Window.partitionBy(*product, "precio_unitario"))
    leading = F.min(F.when(price > 0, F.struct((-F.col("units")).alias("rank"), price.alias("price"))))
    day = Window.partitionBy(*product, "fecha_proceso")
    daily = daily.withColumn("first_on", first_on).withColumn("leading", leading.over(day)["price"])
    # The range ends a day before each row's own, so rows of one date never affect each other.
    earlier = Window.partitionBy(*product).orderBy(F.unix_date("fecha_proceso")).rangeBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col("leading").isNotNull(), F.struct("fecha_proceso", "leading"))
    known = daily.withColumn("force", F.max(dated).over(earlier))
    in_force = F.col("force.leading")
    status = (
        F.when(~F.coalesce(price > 0, F.lit(False)), "unpriced")
        .when(in_force.isNull(), "first")
        .when(price == in_force, "same")
        .when(F.col("first_on") < F.col("fecha_proceso"), "returned")
        .otherwise("new")
    )
    facts = known.select(*(F.col(c).alias(f"_{c}") for c in (*product, "fecha_proceso", "precio_unitario")), in_force.alias("price_in_force"), F.col("force.fecha_proceso").alias("priced_on"), status.alias("status"))
    same = F.lit(True)
    for c in (*product, "fecha_proceso", "precio_unitario"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return summary.join(facts, same).select(
        "pais", "fecha_proceso", "transporte_id", "ruta_id", "material_id", "precio_unitario", "price_in_force", "priced_on", "status"
    )


daily_volume_table = _report(daily_volume)
units_by_level_table = _report(units_by_level)
prices_in_force_table = _report(prices_in_force)
