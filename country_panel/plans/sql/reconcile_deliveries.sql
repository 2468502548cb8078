-- Announced and received lines per dataset and file.
WITH received AS (
  SELECT 'education' AS dataset, file_name, count(DISTINCT line_no) AS lines FROM education_rows GROUP BY file_name
  UNION ALL
  SELECT 'energy', file_name, count(DISTINCT line_no) FROM energy_rows GROUP BY file_name
)
SELECT coalesce(m.dataset, r.dataset) AS dataset, coalesce(m.file_name, r.file_name) AS file_name, expected_lines,
       coalesce(r.lines, 0) AS received_lines,
       CASE WHEN m.file_name IS NULL THEN 'unannounced' WHEN expected_lines IS NULL THEN 'uncounted'
            WHEN expected_lines > 0 AND r.lines IS NULL THEN 'missing' WHEN coalesce(r.lines, 0) < expected_lines THEN 'truncated'
            WHEN coalesce(r.lines, 0) > expected_lines THEN 'excess' ELSE 'complete' END AS status
FROM delivery_manifest m FULL JOIN received r ON m.dataset = r.dataset AND m.file_name = r.file_name
