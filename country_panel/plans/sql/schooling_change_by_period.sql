-- Change in mean schooling from five years earlier.
WITH m AS (SELECT country, year, avg(yr_sch) AS mean FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country, year HAVING avg(yr_sch) IS NOT NULL)
SELECT a.country, a.year, b.mean AS start_mean, a.mean AS end_mean, a.mean - b.mean AS change
FROM m a JOIN m b ON a.country = b.country AND b.year = a.year - 5
