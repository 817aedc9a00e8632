"""Reference SQL (DuckDB dialect) for the delivery summary family.

Each constant is a complete query over the tables registered as views under their
names (``deliveries``, ``summary_store`` ...).  They state the results independently of
the Spark code, for tests to compare against.  Java regex semantics of the product-code
pattern are spelled out: a valid code may be followed by one final line terminator.
"""

# Lines after each cleansing step, ending in the deduplicated, cleansed lines.
CLEANSED_CTES = r"""
WITH required AS (
  SELECT * FROM deliveries
  WHERE pais IS NOT NULL AND fecha_proceso IS NOT NULL AND transporte IS NOT NULL
    AND ruta IS NOT NULL AND material IS NOT NULL AND cantidad IS NOT NULL
), parsed AS (
  SELECT pais,
         CASE WHEN length(fecha_proceso) = 8 AND regexp_full_match(fecha_proceso, '[0-9]{8}')
              THEN CAST(try_strptime(fecha_proceso, '%Y%m%d') AS DATE) END AS fecha_proceso,
         transporte, ruta, tipo_entrega, material, precio, cantidad, unidad
  FROM required
), dated AS (
  SELECT * FROM parsed WHERE fecha_proceso IS NOT NULL
), in_domain AS (
  SELECT * FROM dated WHERE unidad IN ('CS', 'ST')
), positive_qty AS (
  SELECT * FROM in_domain WHERE cantidad > 0
), well_formed AS (
  SELECT * FROM positive_qty
  WHERE regexp_full_match(material, '[A-Z]{2}[0-9]{6}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
), cleansed AS (
  SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad
  FROM (SELECT *, row_number() OVER (
          PARTITION BY pais, fecha_proceso, transporte, ruta, tipo_entrega, material, cantidad
          ORDER BY precio NULLS LAST, unidad NULLS LAST) AS rn
        FROM well_formed) ranked
  WHERE rn = 1
)"""

# Summary of cleansed lines under the default rules (2025, four known types, CS = 20 ST).
SUMMARY_CTES = CLEANSED_CTES + r""", in_range AS (
  SELECT * FROM cleansed WHERE fecha_proceso BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), classified AS (
  SELECT *, CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units
  FROM in_range WHERE tipo_entrega IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')
), grouped AS (
  SELECT pais, fecha_proceso, transporte AS transporte_id, ruta AS ruta_id,
         material AS material_id, precio AS precio_unitario, 'ST' AS unidad_base,
         CAST(sum(CASE WHEN tipo_entrega IN ('ZPRE', 'ZVE1') THEN units ELSE 0 END) AS BIGINT) AS unidades_rutina,
         CAST(sum(CASE WHEN tipo_entrega IN ('Z04', 'Z05') THEN units ELSE 0 END) AS BIGINT) AS unidades_bonificacion,
         CAST(sum(units) AS BIGINT) AS total_unidades
  FROM classified GROUP BY pais, fecha_proceso, transporte, ruta, material, precio
), summary AS (
  SELECT *, CAST(year(fecha_proceso) AS INT) AS anio_proceso,
         CAST(month(fecha_proceso) AS INT) AS mes_proceso,
         unidades_bonificacion > 0 AS es_bonificada
  FROM grouped
)"""

CLEANSED_DELIVERIES_SQL = CLEANSED_CTES + "\nSELECT * FROM cleansed"

DELIVERY_SUMMARY_SQL = SUMMARY_CTES + "\nSELECT * FROM summary"

# Business rules alone over dated, uncleansed lines (repeats count each time).
SUMMARIZED_UNCLEANSED_SQL = r"""
WITH dated AS (
  SELECT pais,
         CASE WHEN length(fecha_proceso) = 8 AND regexp_full_match(fecha_proceso, '[0-9]{8}')
              THEN CAST(try_strptime(fecha_proceso, '%Y%m%d') AS DATE) END AS fecha_proceso,
         transporte, ruta, tipo_entrega, material, precio, cantidad, unidad
  FROM deliveries
), classified AS (
  SELECT *, CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units
  FROM dated
  WHERE fecha_proceso BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    AND tipo_entrega IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')
), grouped AS (
  SELECT pais, fecha_proceso, transporte AS transporte_id, ruta AS ruta_id,
         material AS material_id, precio AS precio_unitario, 'ST' AS unidad_base,
         CAST(sum(CASE WHEN tipo_entrega IN ('ZPRE', 'ZVE1') THEN units ELSE 0 END) AS BIGINT) AS unidades_rutina,
         CAST(sum(CASE WHEN tipo_entrega IN ('Z04', 'Z05') THEN units ELSE 0 END) AS BIGINT) AS unidades_bonificacion,
         CAST(sum(units) AS BIGINT) AS total_unidades
  FROM classified GROUP BY pais, fecha_proceso, transporte, ruta, material, precio
)
SELECT *, CAST(year(fecha_proceso) AS INT) AS anio_proceso,
       CAST(month(fecha_proceso) AS INT) AS mes_proceso,
       unidades_bonificacion > 0 AS es_bonificada
FROM grouped"""

DISTINCT_PARTITIONS_SQL = SUMMARY_CTES + r"""
SELECT DISTINCT strftime(fecha_proceso, '%Y%m%d') AS fecha_folder, pais FROM summary"""
