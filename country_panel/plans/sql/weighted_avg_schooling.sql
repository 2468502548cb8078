-- Population-weighted and plain mean schooling per country and year.
WITH e AS (SELECT *, trunc(pop)::BIGINT * 1000 AS population FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL))
SELECT country, year,
       sum(yr_sch * population) FILTER (WHERE yr_sch IS NOT NULL AND population > 0)
         / sum(population) FILTER (WHERE yr_sch IS NOT NULL AND population > 0) AS weighted_schooling,
       avg(yr_sch) AS unweighted_schooling,
       sum(population)::BIGINT AS population_total
FROM e GROUP BY country, year
