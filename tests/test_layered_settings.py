"""Settings merged from layers, and lines whose quantity dwarfs the usual one."""

from __future__ import annotations

import datetime as dt

import pytest
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.store_queries import PRICED_ENVIRONMENT, RUN_FROM_MARCH, layered_settings_store
from cargotally.tables import read_table


def test_later_layers_override_setting_by_setting():
    rules = DeliveryRules.from_layers(PRICED_ENVIRONMENT, RUN_FROM_MARCH)
    assert (rules.start_date, rules.end_date, rules.country) == (dt.date(2025, 3, 1), dt.date(2025, 12, 31), "GT")
    assert rules.valid_units == ("CS", "ST", "KG") and rules.base_unit == "EA" and "precio" in rules.required_columns
    assert DeliveryRules.from_layers() == DeliveryRules() == DeliveryRules.from_layers({"country": None})
    assert DeliveryRules.from_layers({"valid_units": ["KG"]}, {"valid_units": ["ST"]}).valid_units == ("ST",)
    for wrong in ({"required_columns": ["price"]}, {"colour": "red"}, {"colour": None}, {"extra": {"a": 1}}):
        with pytest.raises(ValueError, match="unknown"):
            DeliveryRules.from_layers(wrong)


def test_run_replaces_only_its_own_partitions(spark, sf0001):
    store = layered_settings_store(spark, sf0001)
    fresh = store.where("unidad_base = 'EA'").cache()
    days = fresh.selectExpr("min(fecha_proceso)", "max(fecha_proceso)", "count_if(precio_unitario is null)", "count(*)").first()
    assert days[0] >= dt.date(2025, 3, 1) and days[1] <= dt.date(2025, 12, 31) and days[2] == 0 and days[3] > 0
    assert [r[0] for r in fresh.select("pais").distinct().collect()] == ["GT"]
    keys = ["fecha_folder", "pais"]
    before = read_table(spark, sf0001, "summary_store")
    untouched = before.join(fresh.select(*keys).distinct(), keys, "left_anti")
    assert store.where("unidad_base = 'ST'").count() == untouched.count()
