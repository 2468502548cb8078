-- What becomes of each delivery file: its lines loaded or rejected, and the names it was the first to bring.
WITH lines AS (
  SELECT DISTINCT 'education' AS dataset, file_name, line_no, delivered_at, country,
         country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL AS accepted FROM education_rows
  UNION ALL
  SELECT DISTINCT 'energy', file_name, line_no, delivered_at, country, country IS NOT NULL FROM energy_rows
), received AS (
  SELECT dataset, file_name, count(*) AS n, count(*) FILTER (WHERE accepted) AS accepted FROM lines GROUP BY ALL
), verdicts AS (
  SELECT coalesce(m.dataset, r.dataset) AS dataset, coalesce(m.file_name, r.file_name) AS file_name, coalesce(n, 0) AS n, coalesce(accepted, 0) AS accepted,
         CASE WHEN m.file_name IS NULL THEN 'unannounced' WHEN expected_lines IS NULL THEN 'uncounted' WHEN n IS NULL AND expected_lines > 0 THEN 'missing'
              WHEN coalesce(n, 0) < expected_lines THEN 'truncated' WHEN n > expected_lines THEN 'excess' ELSE 'complete' END AS status
  FROM delivery_manifest m FULL JOIN received r ON m.dataset = r.dataset AND m.file_name = r.file_name
), actions AS (
  SELECT *, CASE WHEN status = 'truncated' THEN 'held' WHEN n = 0 AND status IN ('missing', 'uncounted') THEN 'awaited' ELSE 'loaded' END AS action FROM verdicts
), firsts AS (
  SELECT country, min({'t': delivered_at, 'd': dataset, 'f': file_name, 'l': line_no}) AS first
  FROM lines JOIN actions USING (dataset, file_name) WHERE lines.accepted AND action = 'loaded' GROUP BY country
), new AS (
  SELECT first.d AS dataset, first.f AS file_name, count(*) AS names FROM firsts WHERE country NOT IN (SELECT nome FROM pais WHERE nome IS NOT NULL) GROUP BY ALL
)
SELECT dataset, file_name, status, action, CASE WHEN action = 'loaded' THEN accepted ELSE 0 END AS loaded_lines,
       CASE WHEN action = 'loaded' THEN n - accepted ELSE 0 END AS rejected_lines, coalesce(names, 0) AS new_countries
FROM actions LEFT JOIN new USING (dataset, file_name)
