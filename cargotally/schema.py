"""Fixed schemas and column names of the delivery data model.

Raw delivery lines arrive as nine positional fields; the summary table and the
stored (partitioned) summary table add business names, unit totals and calendar
parts.  Nothing is inferred: every reader in the library binds to these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw delivery line, in file order.  Fields bind by position, never by header name.
RAW_COLUMNS = (
    "pais",
    "fecha_proceso",
    "transporte",
    "ruta",
    "tipo_entrega",
    "material",
    "precio",
    "cantidad",
    "unidad",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("pais", T.StringType(), True),
        T.StructField("fecha_proceso", T.StringType(), True),
        T.StructField("transporte", T.IntegerType(), True),
        T.StructField("ruta", T.IntegerType(), True),
        T.StructField("tipo_entrega", T.StringType(), True),
        T.StructField("material", T.StringType(), True),
        T.StructField("precio", T.DecimalType(10, 2), True),
        T.StructField("cantidad", T.IntegerType(), True),
        T.StructField("unidad", T.StringType(), True),
    ]
)

RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)

# Business renames applied to the summary, in the order the columns appear.
BUSINESS_RENAMES = {
    "transporte": "transporte_id",
    "ruta": "ruta_id",
    "material": "material_id",
    "precio": "precio_unitario",
    "unidad": "unidad_base",
}

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pais", T.StringType(), True),
        T.StructField("fecha_proceso", T.DateType(), True),
        T.StructField("transporte_id", T.IntegerType(), True),
        T.StructField("ruta_id", T.IntegerType(), True),
        T.StructField("material_id", T.StringType(), True),
        T.StructField("precio_unitario", T.DecimalType(10, 2), True),
        T.StructField("unidad_base", T.StringType(), True),
        T.StructField("unidades_rutina", T.LongType(), True),
        T.StructField("unidades_bonificacion", T.LongType(), True),
        T.StructField("total_unidades", T.LongType(), True),
        T.StructField("anio_proceso", T.IntegerType(), True),
        T.StructField("mes_proceso", T.IntegerType(), True),
        T.StructField("es_bonificada", T.BooleanType(), True),
    ]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)

# Stored table: the summary plus the folder key (date as yyyyMMdd text).
STORE_SCHEMA = T.StructType(
    SUMMARY_SCHEMA.fields + [T.StructField("fecha_folder", T.StringType(), True)]
)
STORE_COLUMNS = tuple(f.name for f in STORE_SCHEMA.fields)

# One summary row per group of these columns.
SUMMARY_KEYS = ("pais", "fecha_proceso", "transporte", "ruta", "material", "precio")
SUMMARY_KEYS_RENAMED = (
    "pais",
    "fecha_proceso",
    "transporte_id",
    "ruta_id",
    "material_id",
    "precio_unitario",
)

# Stored partitions are (date folder, country) pairs.
PARTITION_KEYS = ("fecha_folder", "pais")

# Landing tables.
FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("env", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("resend_of", T.LongType(), True),
    ]
)

RUN_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("env", T.StringType(), True),
        T.StructField("start_date", T.StringType(), True),
        T.StructField("end_date", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("cs_to_st_factor", T.IntegerType(), True),
        T.StructField("routine_types", T.ArrayType(T.StringType()), True),
        T.StructField("bonus_types", T.ArrayType(T.StringType()), True),
        T.StructField("dedup_keys", T.ArrayType(T.StringType()), True),
        T.StructField("drop_duplicates", T.BooleanType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

TABLE_SCHEMAS = {
    "deliveries": RAW_SCHEMA,
    "delivery_files": FILE_LINES_SCHEMA,
    "delivery_file_log": FILE_LOG_SCHEMA,
    "corrected_files": FILE_LINES_SCHEMA,
    "corrected_file_log": FILE_LOG_SCHEMA,
    "summary_store": STORE_SCHEMA,
    "run_params": RUN_PARAMS_SCHEMA,
}
