"""Reference SQL (DuckDB dialect) for the landing-log and landed-file reports."""

LANDING_ORDER_SQL = """
WITH f AS (SELECT DISTINCT * FROM delivery_file_log),
l AS (SELECT file_id, count(*) AS lines FROM delivery_files GROUP BY file_id)
SELECT f.file_id, row_number() OVER (ORDER BY f.landed_at, f.file_id) AS arrival, f.env, f.landed_at,
       coalesce(f.resend_of, f.file_id) AS original_file_id, f.resend_of IS NOT NULL AS is_resend,
       coalesce(l.lines, 0) AS lines
FROM f LEFT JOIN l USING (file_id)"""

RESEND_CHECK_SQL = """
WITH f AS (SELECT DISTINCT file_id, resend_of FROM delivery_file_log WHERE resend_of IS NOT NULL),
cnt AS (SELECT file_id, count(*) AS n FROM delivery_files GROUP BY file_id),
pairs AS (SELECT DISTINCT file_id, line_no, line FROM delivery_files)
SELECT f.file_id, f.resend_of AS original_file_id,
       coalesce(a.n, 0) AS lines, coalesce(b.n, 0) AS original_lines,
       (NOT EXISTS (SELECT line_no, line FROM pairs p WHERE p.file_id = f.file_id
                    EXCEPT SELECT line_no, line FROM pairs q WHERE q.file_id = f.resend_of))
       AND (NOT EXISTS (SELECT line_no, line FROM pairs q WHERE q.file_id = f.resend_of
                        EXCEPT SELECT line_no, line FROM pairs p WHERE p.file_id = f.file_id)) AS same_content
FROM f LEFT JOIN cnt a ON a.file_id = f.file_id LEFT JOIN cnt b ON b.file_id = f.resend_of"""

HEADER_NAMES_SQL = r"""
WITH h AS (
  SELECT DISTINCT file_id, regexp_replace(line, '\r$', '') AS header FROM delivery_files WHERE line_no = 1
), f AS (
  SELECT file_id, CAST(generate_subscripts(string_split(header, ','), 1) AS INT) AS position,
         unnest(string_split(header, ',')) AS raw_name
  FROM h
), n AS (
  SELECT *, replace(replace(replace(
             regexp_replace(lower(raw_name), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'),
             ' ', '_'), '-', '_'), '/', '_') AS name
  FROM f
)
SELECT file_id, position, raw_name, name, count(*) OVER (PARTITION BY file_id, name) > 1 AS collision FROM n"""

HOURLY_LANDING_COUNTS_SQL = """
WITH f AS (
  SELECT DISTINCT file_id, file_name, landed_at, resend_of FROM delivery_file_log WHERE env = 'prod'
), l AS (
  SELECT file_id, count(*) AS n FROM delivery_files GROUP BY file_id
), x AS (
  SELECT f.*, coalesce(l.n, 0) AS lines,
         coalesce(CAST(timezone('UTC', f.landed_at) AS DATE)
                  > CAST(try_strptime(regexp_extract(f.file_name, '[0-9]{8}'), '%Y%m%d') AS DATE), false) AS late
  FROM f LEFT JOIN l USING (file_id)
)
SELECT date_trunc('hour', timezone('UTC', landed_at)) AS window_start, count(*) AS files,
       CAST(sum(lines) AS BIGINT) AS lines,
       count(*) FILTER (WHERE resend_of IS NOT NULL) AS resends,
       count(*) FILTER (WHERE late) AS late_files
FROM x GROUP BY 1"""

RESENDS_BY_SENDER_SQL = """
WITH files AS (
  SELECT DISTINCT file_id, sender, resend_of, 0 AS corrected FROM delivery_file_log
  UNION ALL SELECT DISTINCT file_id, sender, resend_of, 1 FROM corrected_file_log
), texts AS (
  SELECT file_id, 0 AS corrected, list(line ORDER BY line_no) AS lines, list(line_no ORDER BY line_no) AS numbers
  FROM delivery_files GROUP BY file_id
  UNION ALL
  SELECT file_id, 1, list(line ORDER BY line_no), list(line_no ORDER BY line_no) FROM corrected_files GROUP BY file_id
)
SELECT f.sender, count(*) AS files, count(f.resend_of) AS resent,
       count(*) FILTER (f.resend_of IS NOT NULL
         AND (a.lines IS DISTINCT FROM b.lines OR a.numbers IS DISTINCT FROM b.numbers)) AS changed
FROM files f
LEFT JOIN texts a ON a.file_id = f.file_id AND a.corrected = f.corrected
LEFT JOIN texts b ON b.file_id = f.resend_of AND b.corrected = 0
GROUP BY f.sender"""
