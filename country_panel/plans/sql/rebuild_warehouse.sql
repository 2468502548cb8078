-- Row counts of the three warehouse tables after the load sequence.
SELECT 'country' AS table_name, (SELECT count(*) FROM (SELECT country FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) UNION SELECT country FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL))) AS rows
UNION ALL SELECT 'education', 1 * (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL))
UNION ALL SELECT 'energy', 8 * 1 * (SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM energy_rows WHERE country IS NOT NULL))
