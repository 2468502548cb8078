-- Mean attainment percentages per country and year.
WITH e AS (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL)
SELECT country, year, avg(lu) AS pct_none, avg(lp) AS pct_primary_attained, avg(lpc) AS pct_primary_complete,
       avg(ls) AS pct_secondary_attained, avg(lsc) AS pct_secondary_complete,
       avg(lh) AS pct_tertiary_attained, avg(lhc) AS pct_tertiary_complete
FROM e GROUP BY country, year
