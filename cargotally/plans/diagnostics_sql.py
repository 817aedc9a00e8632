"""Reference SQL (DuckDB dialect) for the funnel, quarantine and code diagnostics."""

from cargotally.plans.line_queries_sql import MATERIAL_OK, PARSED_DATE
from cargotally.plans.summary_sql import CLEANSED_CTES, SUMMARY_CTES

CLEANSING_FUNNEL_SQL = SUMMARY_CTES + """
SELECT CAST(step_order AS INT) AS step_order, step, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 1 AS step_order, 'input' AS step, (SELECT count(*) FROM deliveries) AS rows
  UNION ALL SELECT 2, 'required', (SELECT count(*) FROM required)
  UNION ALL SELECT 3, 'dated', (SELECT count(*) FROM dated)
  UNION ALL SELECT 4, 'in_domain', (SELECT count(*) FROM in_domain)
  UNION ALL SELECT 5, 'positive_qty', (SELECT count(*) FROM positive_qty)
  UNION ALL SELECT 6, 'well_formed', (SELECT count(*) FROM well_formed)
  UNION ALL SELECT 7, 'cleansed', (SELECT count(*) FROM cleansed)
  UNION ALL SELECT 8, 'in_range', (SELECT count(*) FROM in_range)
  UNION ALL SELECT 9, 'classified', (SELECT count(*) FROM classified)
  UNION ALL SELECT 10, 'result', (SELECT count(*) FROM summary)
) steps"""

REJECTED_LINES_SQL = (
    """
WITH base AS (
  SELECT *, """
    + PARSED_DATE
    + """ AS d FROM deliveries
), tagged AS (
  SELECT *, CASE
      WHEN pais IS NULL OR fecha_proceso IS NULL OR transporte IS NULL OR ruta IS NULL
           OR material IS NULL OR cantidad IS NULL THEN 'null_required'
      WHEN d IS NULL THEN 'bad_date'
      WHEN unidad IS NULL OR unidad NOT IN ('CS', 'ST') THEN 'bad_unit'
      WHEN NOT (cantidad > 0) THEN 'non_positive_quantity'
      WHEN NOT """
    + MATERIAL_OK
    + """ THEN 'bad_material'
    END AS reason
  FROM base
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY pais, fecha_proceso, transporte, ruta, tipo_entrega, material, cantidad
      ORDER BY precio NULLS LAST, unidad NULLS LAST) AS rn
  FROM tagged WHERE reason IS NULL
), later AS (
  SELECT *, CASE
      WHEN rn > 1 THEN 'duplicate'
      WHEN d NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN 'out_of_range'
      WHEN tipo_entrega IS NULL OR tipo_entrega NOT IN ('ZPRE', 'ZVE1', 'Z04', 'Z05') THEN 'unknown_type'
    END AS later_reason
  FROM ranked
)
SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad, reason
FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad, later_reason
FROM later WHERE later_reason IS NOT NULL"""
)

DEDUP_CONFLICT_KEYS_SQL = CLEANSED_CTES + """
SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, cantidad,
       count(*) AS rows,
       count(DISTINCT coalesce(CAST(precio AS VARCHAR), 'NULL') || '|' || coalesce(unidad, 'NULL')) AS variants
FROM well_formed
GROUP BY pais, fecha_proceso, transporte, ruta, tipo_entrega, material, cantidad
HAVING count(DISTINCT coalesce(CAST(precio AS VARCHAR), 'NULL') || '|' || coalesce(unidad, 'NULL')) > 1"""

UNKNOWN_DELIVERY_TYPES_SQL = CLEANSED_CTES + """
SELECT tipo_entrega, count(*) AS rows,
       CAST(sum(CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END) AS BIGINT) AS units
FROM cleansed
WHERE fecha_proceso BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND (tipo_entrega IS NULL OR tipo_entrega NOT IN ('ZPRE', 'ZVE1', 'Z04', 'Z05'))
GROUP BY tipo_entrega"""


def _canonical(x: str) -> str:
    return (
        f"CASE column_name WHEN 'pais' THEN {x} IN ('GT', 'SV', 'HN', 'EC', 'CR', 'PA', 'NI') "
        f"WHEN 'tipo_entrega' THEN {x} IN ('ZPRE', 'ZVE1', 'Z04', 'Z05') "
        f"WHEN 'unidad' THEN {x} IN ('CS', 'ST') "
        f"ELSE " + MATERIAL_OK.replace("material", x) + " END"
    )


NONCANONICAL_CODES_SQL = (
    r"""
WITH v AS (
  SELECT 'pais' AS column_name, pais AS value FROM deliveries
  UNION ALL SELECT 'tipo_entrega', tipo_entrega FROM deliveries
  UNION ALL SELECT 'unidad', unidad FROM deliveries
  UNION ALL SELECT 'material', material FROM deliveries
), c AS (
  SELECT column_name, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY column_name, value
), r AS (
  SELECT *, upper(regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS fixed FROM c
)
SELECT column_name, value, CASE WHEN """
    + _canonical("fixed")
    + """ THEN fixed END AS repaired, rows
FROM r WHERE NOT ("""
    + _canonical("value")
    + ")"
)

UNIT_OVERFLOW_LINES_SQL = CLEANSED_CTES + """
SELECT * FROM (
  SELECT *, CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units FROM cleansed
) u WHERE units > 2147483647"""

IMPLAUSIBLE_QUANTITIES_SQL = CLEANSED_CTES + """,
sized AS (
  SELECT *, CAST(cantidad AS BIGINT) * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units FROM cleansed
),
of_product AS (SELECT material AS product, median(units) AS median_units FROM sized GROUP BY material HAVING count(*) >= 10)
SELECT *, units / usual AS times FROM (
  SELECT sized.*, coalesce(median_units, (SELECT median(units) FROM sized)) AS usual
  FROM sized LEFT JOIN of_product ON material = product
) s WHERE units > 1000 * usual"""
