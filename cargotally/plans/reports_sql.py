"""Reference SQL (DuckDB dialect) for the reports over the default summary and for the
invariant checks run with deliberately wrong parameters."""

from cargotally.plans.summary_sql import SUMMARY_CTES

# The default summary computed with a case factor of -1.
NEGATIVE_FACTOR_SUMMARY_CTES = SUMMARY_CTES.replace("WHEN 'CS' THEN 20", "WHEN 'CS' THEN -1")

# The default summary with ZVE1 listed as both a routine and a bonus code.
OVERLAPPING_TYPES_SUMMARY_CTES = SUMMARY_CTES.replace(
    "WHEN tipo_entrega IN ('Z04', 'Z05') THEN units", "WHEN tipo_entrega IN ('Z04', 'Z05', 'ZVE1') THEN units"
)

COUNTRY_DAILY_UNITS_SQL = SUMMARY_CTES + """
SELECT pais, fecha_proceso,
       count(DISTINCT transporte_id) AS transports, count(DISTINCT ruta_id) AS routes,
       count(DISTINCT material_id) AS materials,
       CAST(sum(unidades_rutina) AS BIGINT) AS routine,
       CAST(sum(unidades_bonificacion) AS BIGINT) AS bonus,
       CAST(sum(total_unidades) AS BIGINT) AS total
FROM summary GROUP BY pais, fecha_proceso"""

TOP_MATERIALS_BY_COUNTRY_SQL = SUMMARY_CTES + """, per_material AS (
  SELECT pais, material_id, CAST(sum(total_unidades) AS BIGINT) AS total_unidades,
         CAST(sum(unidades_bonificacion) AS BIGINT) AS bonus
  FROM summary GROUP BY pais, material_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pais ORDER BY total_unidades DESC, material_id ASC) AS INT) AS rank
  FROM per_material
)
SELECT pais, rank, material_id, total_unidades, bonus FROM ranked WHERE rank <= 10"""

ROUTE_MONTHLY_UNITS_SQL = SUMMARY_CTES + """
SELECT pais, ruta_id, anio_proceso, mes_proceso,
       count(DISTINCT transporte_id) AS transports, count(DISTINCT fecha_proceso) AS days,
       CAST(sum(total_unidades) AS BIGINT) AS total, CAST(sum(unidades_bonificacion) AS BIGINT) AS bonus
FROM summary GROUP BY pais, ruta_id, anio_proceso, mes_proceso"""

MONTHLY_UNITS_BY_COUNTRY_SQL = SUMMARY_CTES + """
SELECT anio_proceso, mes_proceso, pais, count(*) AS rows,
       CAST(sum(unidades_rutina) AS BIGINT) AS routine,
       CAST(sum(unidades_bonificacion) AS BIGINT) AS bonus,
       CAST(sum(total_unidades) AS BIGINT) AS total,
       count(*) FILTER (WHERE es_bonificada) AS bonified_rows,
       CASE WHEN sum(total_unidades) <> 0
            THEN CAST(sum(unidades_bonificacion) AS DOUBLE) / CAST(sum(total_unidades) AS DOUBLE) END AS bonus_share
FROM summary GROUP BY anio_proceso, mes_proceso, pais"""

PRICE_VARIANTS_SQL = SUMMARY_CTES + """
SELECT pais, fecha_proceso, transporte_id, ruta_id, material_id, count(*) AS prices,
       min(precio_unitario) AS min_price, max(precio_unitario) AS max_price,
       bool_or(precio_unitario IS NULL) AS has_null_price,
       CAST(sum(total_unidades) AS BIGINT) AS total_unidades
FROM summary GROUP BY pais, fecha_proceso, transporte_id, ruta_id, material_id
HAVING count(*) > 1"""

POSITIVE_TOTAL_VIOLATIONS_SQL = NEGATIVE_FACTOR_SUMMARY_CTES + """
SELECT count(*) FILTER (WHERE total_unidades <= 0) AS violations FROM summary"""

NEGATIVE_PART_VIOLATIONS_SQL = NEGATIVE_FACTOR_SUMMARY_CTES + """
SELECT count(*) FILTER (WHERE unidades_rutina < 0 OR unidades_bonificacion < 0) AS violations FROM summary"""

TOTAL_BELOW_PARTS_VIOLATIONS_SQL = OVERLAPPING_TYPES_SUMMARY_CTES + """
SELECT count(*) FILTER (WHERE total_unidades < unidades_rutina + unidades_bonificacion) AS violations FROM summary"""

GATE_OUTCOME_WITH_NEGATIVE_FACTOR_SQL = NEGATIVE_FACTOR_SUMMARY_CTES + """, counts AS (
  SELECT 1 AS o, 'total_positive' AS rule, count(*) FILTER (WHERE total_unidades <= 0) AS violations FROM summary
  UNION ALL
  SELECT 2, 'parts_non_negative', count(*) FILTER (WHERE unidades_rutina < 0 OR unidades_bonificacion < 0) FROM summary
  UNION ALL
  SELECT 3, 'total_covers_parts', count(*) FILTER (WHERE total_unidades < unidades_rutina + unidades_bonificacion) FROM summary
)
SELECT rule, violations FROM counts WHERE violations > 0 ORDER BY o LIMIT 1"""

MATERIAL_PRICE_PERIODS_SQL = SUMMARY_CTES + """
SELECT pais, material_id, precio_unitario, min(fecha_proceso) AS first_date, max(fecha_proceso) AS last_date,
       count(*) AS rows, CAST(sum(total_unidades) AS BIGINT) AS total_unidades
FROM summary GROUP BY pais, material_id, precio_unitario"""

ROUTE_CONCENTRATION_SQL = SUMMARY_CTES + """, routes AS (
  SELECT pais, ruta_id, count(*) AS rows, CAST(sum(total_unidades) AS BIGINT) AS units FROM summary GROUP BY pais, ruta_id
), countries AS (
  SELECT pais, sum(rows) AS all_rows, sum(units) AS all_units FROM routes GROUP BY pais
)
SELECT pais, ruta_id,
       CAST(row_number() OVER (PARTITION BY pais ORDER BY units DESC, ruta_id) AS INT) AS position, rows, units,
       CAST(rows AS DOUBLE) / CAST(all_rows AS DOUBLE) AS row_share,
       CAST(units AS DOUBLE) / CAST(all_units AS DOUBLE) AS unit_share,
       CAST(sum(units) OVER (PARTITION BY pais ORDER BY units DESC, ruta_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST(all_units AS DOUBLE) AS cumulative_share
FROM routes JOIN countries USING (pais)"""

DAILY_VOLUME_SQL = SUMMARY_CTES + """, units AS (
  SELECT pais, fecha_proceso, CAST(sum(total_unidades) AS BIGINT) AS total FROM summary GROUP BY pais, fecha_proceso
), days AS (
  SELECT pais, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS fecha_proceso
  FROM (SELECT DISTINCT pais FROM summary)
), daily AS (
  SELECT d.pais, d.fecha_proceso, coalesce(u.total, 0) AS total
  FROM days d LEFT JOIN units u ON u.pais = d.pais AND u.fecha_proceso = d.fecha_proceso
), compared AS (
  SELECT d.pais, d.fecha_proceso, any_value(d.total) AS total, CAST(median(e.total) AS DOUBLE) AS usual
  FROM daily d LEFT JOIN daily e ON e.pais = d.pais AND d.fecha_proceso - e.fecha_proceso IN (7, 14, 21, 28)
  GROUP BY d.pais, d.fecha_proceso
)
SELECT pais, fecha_proceso, total, usual, CASE WHEN usual <> 0 THEN total / usual END AS ratio FROM compared"""

UNITS_BY_LEVEL_SQL = SUMMARY_CTES + """
SELECT pais, ruta_id, mes_proceso,
       CAST(sum(unidades_rutina) AS BIGINT) AS routine, CAST(sum(unidades_bonificacion) AS BIGINT) AS bonus,
       CAST(sum(total_unidades) AS BIGINT) AS total,
       count(DISTINCT material_id) AS products, count(DISTINCT transporte_id) AS transports
FROM summary GROUP BY CUBE (pais, ruta_id, mes_proceso) HAVING count(*) > 0"""

PRICES_IN_FORCE_SQL = SUMMARY_CTES + """, priced AS (
  SELECT pais, material_id, fecha_proceso, precio_unitario AS price, sum(total_unidades) AS units
  FROM summary WHERE precio_unitario > 0 GROUP BY ALL
), day_price AS (
  SELECT pais, material_id, fecha_proceso, first(price ORDER BY units DESC, price) AS price FROM priced GROUP BY ALL
), matched AS (
  SELECT s.*, l.price AS price_in_force, l.fecha_proceso AS priced_on
  FROM summary s ASOF LEFT JOIN day_price l
    ON s.pais = l.pais AND s.material_id = l.material_id AND s.fecha_proceso > l.fecha_proceso
)
SELECT pais, fecha_proceso, transporte_id, ruta_id, material_id, precio_unitario, price_in_force, priced_on,
       CASE WHEN precio_unitario IS NULL OR precio_unitario <= 0 THEN 'unpriced'
            WHEN price_in_force IS NULL THEN 'first'
            WHEN precio_unitario = price_in_force THEN 'same'
            WHEN EXISTS (SELECT 1 FROM priced p WHERE p.pais = m.pais AND p.material_id = m.material_id
                         AND p.price = m.precio_unitario AND p.fecha_proceso < m.fecha_proceso) THEN 'returned'
            ELSE 'new' END AS status
FROM matched m"""
