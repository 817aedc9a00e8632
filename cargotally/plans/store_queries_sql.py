"""Reference SQL (DuckDB dialect) for the store after a run: each partition present in
the run's rows holds exactly those rows; every other stored partition is unchanged."""

from cargotally.plans.summary_sql import SUMMARY_CTES

_DEFAULT_RANGE = "WHERE fecha_proceso BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"

# Guatemala, March 2025 only (exact country match).
COUNTRY_RERUN_SUMMARY_CTES = SUMMARY_CTES.replace(
    _DEFAULT_RANGE, "WHERE fecha_proceso BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND pais = 'GT'"
)

_REPLACE_BY_DATE_AND_COUNTRY = """, new AS (
  SELECT *, strftime(fecha_proceso, '%Y%m%d') AS fecha_folder FROM summary
)
SELECT * FROM new
UNION ALL
SELECT * FROM summary_store s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.fecha_folder = s.fecha_folder AND n.pais = s.pais)"""

_REPLACE_BY_DATE = """, new AS (
  SELECT *, strftime(fecha_proceso, '%Y%m%d') AS fecha_folder FROM summary
)
SELECT * FROM new
UNION ALL
SELECT * FROM summary_store s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.fecha_folder = s.fecha_folder)"""

DEFAULT_JOB_STORE_SQL = SUMMARY_CTES + _REPLACE_BY_DATE_AND_COUNTRY

COUNTRY_RERUN_STORE_SQL = COUNTRY_RERUN_SUMMARY_CTES + _REPLACE_BY_DATE_AND_COUNTRY

DATE_PARTITIONED_RERUN_STORE_SQL = COUNTRY_RERUN_SUMMARY_CTES + _REPLACE_BY_DATE

STORED_SUMMARY_SQL = "SELECT * FROM summary_store"

PARTITION_INVENTORY_SQL = """
SELECT fecha_folder, pais, count(*) AS rows,
       CAST(sum(unidades_rutina) AS BIGINT) AS routine,
       CAST(sum(unidades_bonificacion) AS BIGINT) AS bonus,
       CAST(sum(total_unidades) AS BIGINT) AS total,
       count(*) FILTER (WHERE es_bonificada) AS bonus_rows,
       count(DISTINCT material_id) AS materials
FROM summary_store GROUP BY fecha_folder, pais"""

PARTITION_CHANGES_SQL = SUMMARY_CTES + """, new AS (
  SELECT strftime(fecha_proceso, '%Y%m%d') AS fecha_folder, pais, count(*) AS n FROM summary GROUP BY 1, 2
), old AS (
  SELECT fecha_folder, pais, count(*) AS n FROM summary_store GROUP BY 1, 2
)
SELECT coalesce(new.fecha_folder, old.fecha_folder) AS fecha_folder, coalesce(new.pais, old.pais) AS pais,
       CASE WHEN new.n IS NOT NULL AND old.n IS NOT NULL THEN 'replaced'
            WHEN new.n IS NOT NULL THEN 'added' ELSE 'kept' END AS action,
       coalesce(old.n, 0) AS rows_before,
       coalesce(new.n, old.n, 0) AS rows_after
FROM new FULL OUTER JOIN old ON new.fecha_folder = old.fecha_folder AND new.pais = old.pais"""

PLAIN_LAYOUT_LISTING_SQL = """
SELECT fecha_folder || '/' || pais AS folder, count(*) AS rows FROM summary_store GROUP BY 1"""

STORE_DRIFT_SQL = SUMMARY_CTES + """, new AS (
  SELECT *, strftime(fecha_proceso, '%Y%m%d') AS fecha_folder FROM summary
), j AS (
  SELECT coalesce(s.fecha_folder, n.fecha_folder) AS fecha_folder, coalesce(s.pais, n.pais) AS pais,
         s.pais IS NOT NULL AS in_old, n.pais IS NOT NULL AS in_new,
         s.unidades_rutina IS NOT DISTINCT FROM n.unidades_rutina
           AND s.unidades_bonificacion IS NOT DISTINCT FROM n.unidades_bonificacion
           AND s.total_unidades IS NOT DISTINCT FROM n.total_unidades AS same
  FROM summary_store s FULL OUTER JOIN new n
    ON s.pais = n.pais AND s.fecha_proceso = n.fecha_proceso AND s.transporte_id = n.transporte_id
   AND s.ruta_id = n.ruta_id AND s.material_id = n.material_id
   AND s.precio_unitario IS NOT DISTINCT FROM n.precio_unitario
)
SELECT fecha_folder, pais,
       count(*) FILTER (WHERE in_old) AS rows_stored,
       count(*) FILTER (WHERE in_new) AS rows_new,
       count(*) FILTER (WHERE in_old AND NOT in_new) AS only_stored,
       count(*) FILTER (WHERE in_new AND NOT in_old) AS only_new,
       count(*) FILTER (WHERE in_old AND in_new AND NOT same) AS changed,
       count(*) FILTER (WHERE in_old AND in_new AND same) AS unchanged
FROM j GROUP BY fecha_folder, pais"""
