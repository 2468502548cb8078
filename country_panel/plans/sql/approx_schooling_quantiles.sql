-- Per year: line count and the smallest schooling value with at least q*n values at or below it.
WITH v AS (SELECT year, yr_sch FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) WHERE yr_sch IS NOT NULL),
     r AS (SELECT year, yr_sch, row_number() OVER (PARTITION BY year ORDER BY yr_sch) AS pos, count(*) OVER (PARTITION BY year) AS n FROM v)
SELECT year, max(n) AS n,
       min(yr_sch) FILTER (WHERE pos >= 0.25 * n) AS q25,
       min(yr_sch) FILTER (WHERE pos >= 0.5 * n) AS median,
       min(yr_sch) FILTER (WHERE pos >= 0.75 * n) AS q75
FROM r GROUP BY year
