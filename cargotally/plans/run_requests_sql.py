"""Reference SQL (DuckDB dialect) for validating requested runs."""


def _bound(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"
    )


RUN_PARAMS_VALIDATION_SQL = (
    """
WITH p AS (
  SELECT *, """
    + _bound("start_date")
    + " AS sd, "
    + _bound("end_date")
    + """ AS ed FROM run_params
), r AS (
  SELECT *, CASE
      WHEN env IS NULL OR env NOT IN ('prod', 'develop') THEN 'unknown_env'
      WHEN start_date IS NOT NULL AND sd IS NULL THEN 'bad_start_date'
      WHEN end_date IS NOT NULL AND ed IS NULL THEN 'bad_end_date'
      WHEN dedup_keys IS NOT NULL AND len(list_filter(dedup_keys, lambda k: NOT coalesce(k IN (
           'pais', 'fecha_proceso', 'transporte', 'ruta', 'tipo_entrega', 'material', 'precio',
           'cantidad', 'unidad'), false))) > 0 THEN 'bad_dedup_key'
    END AS reason
  FROM p
)
SELECT run_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce(sd, DATE '2025-01-01') END AS start_date,
       CASE WHEN reason IS NULL THEN coalesce(ed, DATE '2025-12-31') END AS end_date,
       CASE WHEN reason IS NULL AND country <> '' THEN country END AS country
FROM r"""
)
