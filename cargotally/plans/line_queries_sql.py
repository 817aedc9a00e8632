"""Reference SQL (DuckDB dialect) for the single-operator jobs over raw delivery lines."""

# yyyyMMdd text to a date: eight ASCII digits forming a real date, else NULL.
PARSED_DATE = (
    "CASE WHEN length(fecha_proceso) = 8 AND regexp_full_match(fecha_proceso, '[0-9]{8}') "
    "THEN CAST(try_strptime(fecha_proceso, '%Y%m%d') AS DATE) END"
)

# Product code with Java's `$`: one final line terminator may follow a valid code.
MATERIAL_OK = r"regexp_full_match(material, '[A-Z]{2}[0-9]{6}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')"

LINES_WITH_REQUIRED_FIELDS_SQL = """
SELECT * FROM deliveries
WHERE pais IS NOT NULL AND fecha_proceso IS NOT NULL AND transporte IS NOT NULL
  AND ruta IS NOT NULL AND material IS NOT NULL AND cantidad IS NOT NULL"""

LINES_WITH_VALID_UNIT_SQL = "SELECT * FROM deliveries WHERE unidad IN ('CS', 'ST')"

LINES_WITH_POSITIVE_QUANTITY_SQL = "SELECT * FROM deliveries WHERE cantidad > 0"

LINES_WITH_VALID_MATERIAL_SQL = "SELECT * FROM deliveries WHERE " + MATERIAL_OK

LINES_IN_2025_SQL = (
    "SELECT * REPLACE (" + PARSED_DATE + " AS fecha_proceso) FROM deliveries WHERE ("
    + PARSED_DATE
    + ") BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
)

LINES_OF_COUNTRY_SQL = "SELECT * FROM deliveries WHERE pais = 'SV'"

LINES_OF_KNOWN_TYPE_SQL = "SELECT * FROM deliveries WHERE tipo_entrega IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')"

LINES_WITH_PARSED_DATE_SQL = "SELECT * REPLACE (" + PARSED_DATE + " AS fecha_proceso) FROM deliveries"

LINES_WITH_ORIGINAL_COLUMNS_SQL = (
    "SELECT *, cantidad AS cantidad_original, unidad AS unidad_original FROM deliveries"
)

LINES_IN_SINGLE_UNITS_SQL = """
SELECT * REPLACE (CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS cantidad)
FROM deliveries"""

LINES_WITH_BASE_UNIT_SQL = "SELECT * REPLACE ('ST' AS unidad) FROM deliveries"

LINES_WITH_CALENDAR_PARTS_SQL = (
    "SELECT * REPLACE (" + PARSED_DATE + " AS fecha_proceso), "
    "CAST(year(" + PARSED_DATE + ") AS INT) AS anio_proceso, "
    "CAST(month(" + PARSED_DATE + ") AS INT) AS mes_proceso FROM deliveries"
)

LINES_WITH_BUSINESS_NAMES_SQL = """
SELECT pais, fecha_proceso, transporte AS transporte_id, ruta AS ruta_id, tipo_entrega,
       material AS material_id, precio AS precio_unitario, cantidad, unidad AS unidad_base
FROM deliveries"""

DATED_LINES_WITH_FOLDER_KEY_SQL = (
    "SELECT * FROM (SELECT * REPLACE (" + PARSED_DATE + " AS fecha_proceso) FROM deliveries) d, "
    "LATERAL (SELECT strftime(d.fecha_proceso, '%Y%m%d') AS fecha_folder) k WHERE d.fecha_proceso IS NOT NULL"
)

LINES_DEDUPLICATED_BY_KEY_SQL = """
SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad
FROM (SELECT *, row_number() OVER (
        PARTITION BY fecha_proceso, pais, material, tipo_entrega, transporte, ruta, cantidad
        ORDER BY precio NULLS LAST, unidad NULLS LAST) AS rn
      FROM deliveries) ranked
WHERE rn = 1"""

LINES_WITHOUT_REPEATS_SQL = "SELECT DISTINCT * FROM deliveries"

CATEGORY_UNITS_BY_GROUP_SQL = """
WITH u AS (
  SELECT *, CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units
  FROM deliveries WHERE tipo_entrega IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')
)
SELECT pais, fecha_proceso, transporte, ruta, material, precio, unidad,
       CAST(sum(CASE WHEN tipo_entrega IN ('ZPRE', 'ZVE1') THEN units ELSE 0 END) AS BIGINT) AS unidades_rutina,
       CAST(sum(CASE WHEN tipo_entrega IN ('Z04', 'Z05') THEN units ELSE 0 END) AS BIGINT) AS unidades_bonificacion
FROM u GROUP BY pais, fecha_proceso, transporte, ruta, material, precio, unidad"""

TOTAL_UNITS_BY_GROUP_SQL = """
WITH u AS (
  SELECT *, CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units
  FROM deliveries WHERE tipo_entrega IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')
)
SELECT pais, fecha_proceso, transporte, ruta, material, precio, unidad,
       CAST(sum(units) AS BIGINT) AS total_unidades
FROM u GROUP BY pais, fecha_proceso, transporte, ruta, material, precio, unidad"""

STORED_ROWS_BONUS_FLAG_SQL = """
SELECT pais, fecha_proceso, transporte_id, ruta_id, material_id, precio_unitario,
       unidades_bonificacion, unidades_bonificacion > 0 AS flag
FROM summary_store"""
