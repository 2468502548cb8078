-- Relative gain in mean schooling from 2000 to 2010.
WITH m AS (SELECT country, avg(yr_sch) FILTER (WHERE year = 2000) AS mean_2000, avg(yr_sch) FILTER (WHERE year = 2010) AS mean_2010
           FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country)
SELECT country, mean_2000, mean_2010, mean_2010 - mean_2000 AS gain,
       CASE WHEN mean_2000 <> 0 THEN 100.0 * (mean_2010 - mean_2000) / mean_2000 END AS gain_percent
FROM m WHERE mean_2000 IS NOT NULL AND mean_2010 IS NOT NULL
ORDER BY gain_percent DESC NULLS FIRST, country
