-- Mean schooling per country and decade.
SELECT country, (year - year % 10)::INTEGER AS decade, avg(yr_sch) AS avg_schooling, count(*) AS lines,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country, decade
