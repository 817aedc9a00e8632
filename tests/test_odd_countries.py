"""Country values that cannot name a folder, and a base unit with another label."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cargotally.plans.rules import DeliveryRules
from cargotally.schema import STORE_COLUMNS, STORE_SCHEMA
from cargotally.sources.store import plain_layout_folders, read_plain_layout, read_store, write_partitions, write_plain_layout

COUNTRIES = ["GT", "", "_GT", ".GT", "A/B", "~", "~null"]


@pytest.fixture
def rows(spark):
    values = {
        "fecha_proceso": dt.date(2025, 1, 1), "transporte_id": 1, "ruta_id": 1, "material_id": "AA000001", "precio_unitario": Decimal("1.00"),
        "unidad_base": "ST", "unidades_rutina": 1, "unidades_bonificacion": 0, "total_unidades": 1, "anio_proceso": 2025, "mes_proceso": 1,
        "es_bonificada": False, "fecha_folder": "20250101",
    }
    return spark.createDataFrame([tuple((values | {"pais": c})[n] for n in STORE_SCHEMA.fieldNames()) for c in COUNTRIES], STORE_SCHEMA)


def test_partitioned_store_keeps_every_country_over_reruns(spark, rows, tmp_path):
    for _ in range(2):
        write_partitions(rows, str(tmp_path / "store"))
    stored = read_store(spark, str(tmp_path / "store"))
    assert stored.columns == list(STORE_COLUMNS)
    assert sorted(r.pais for r in stored.collect()) == sorted(COUNTRIES)
    assert stored.where("pais = ''").count() == 1


def test_plain_layout_keeps_every_country_over_reruns(spark, rows, tmp_path):
    for _ in range(2):
        write_plain_layout(rows, str(tmp_path / "plain"))
    assert sorted(r.pais for r in read_plain_layout(spark, str(tmp_path / "plain")).collect()) == sorted(COUNTRIES)
    assert sorted(r.folder for r in plain_layout_folders(spark, str(tmp_path / "plain")).collect()) == sorted(f"20250101/{c}" for c in COUNTRIES)


def test_base_unit_is_a_label_and_unknown_columns_are_rejected():
    assert DeliveryRules.resolve(base_unit="EA").unit_factors == DeliveryRules.resolve().unit_factors
    with pytest.raises(ValueError):
        DeliveryRules.resolve(required_columns=["nothing"])
