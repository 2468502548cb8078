-- Cohorts described by two or more accepted lines.
SELECT country, year, sex, agefrom, ageto, count(*) AS lines, count(DISTINCT file_name) AS files,
       count(DISTINCT yr_sch) AS distinct_schooling, count(DISTINCT yr_sch) > 1 AS conflicting
FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country, year, sex, agefrom, ageto HAVING count(*) >= 2
