-- Countries ranked by mean 1980-2010 schooling, NULL first, ties sharing a rank.
WITH a AS (SELECT country, avg(yr_sch) AS avg_schooling FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) WHERE year BETWEEN 1980 AND 2010 GROUP BY country)
SELECT country, avg_schooling, rank() OVER (ORDER BY round(avg_schooling, 9) DESC NULLS FIRST) AS rank FROM a
