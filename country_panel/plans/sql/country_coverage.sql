-- Countries per dataset with line counts and the overall year span.
WITH e AS (SELECT country, count(*) AS n, min(year) AS lo, max(year) AS hi FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country),
     g AS (SELECT country, count(*) AS n, min(year) AS lo, max(year) AS hi FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL) GROUP BY country)
SELECT coalesce(e.country, g.country) AS country, coalesce(e.n, 0) AS education_lines, coalesce(g.n, 0) AS energy_lines,
       least(e.lo, g.lo) AS first_year, greatest(e.hi, g.hi) AS last_year,
       coalesce(e.n, 0) > 0 AND coalesce(g.n, 0) > 0 AS in_both
FROM e FULL OUTER JOIN g ON e.country = g.country
