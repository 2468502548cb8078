-- Unweighted mean schooling per country, 1980-2010.
SELECT country, avg(yr_sch) AS avg_schooling, count(*) AS lines FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) WHERE year BETWEEN 1980 AND 2010 GROUP BY country
