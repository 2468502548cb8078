-- Per dataset: files, distinct lines, accepted and rejected lines, distinct names.
WITH e AS (SELECT DISTINCT file_name, line_no, country, year, pop FROM education_rows),
     g AS (SELECT DISTINCT file_name, line_no, country FROM energy_rows)
SELECT 'education' AS dataset, count(DISTINCT file_name) AS files, count(*) AS lines,
       count(*) FILTER (WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) AS accepted,
       count(*) FILTER (WHERE NOT (country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL)) AS rejected,
       count(DISTINCT country) FILTER (WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) AS countries
FROM e
UNION ALL
SELECT 'energy', count(DISTINCT file_name), count(*), count(*) FILTER (WHERE country IS NOT NULL),
       count(*) FILTER (WHERE country IS NULL), count(DISTINCT country)
FROM g
