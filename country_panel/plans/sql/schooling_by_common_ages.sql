-- Every single age from the narrowest band over it, gathered in three age groups.
WITH current AS (
  SELECT country, year, sex, agefrom, ageto, trunc(pop) * 1000 AS heads, yr_sch
  FROM (SELECT DISTINCT file_name, line_no, delivered_at, country, year, sex, agefrom, ageto, pop, yr_sch FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY country, year, sex, agefrom, ageto ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
), bands AS (
  SELECT *, CASE WHEN ageto = 999 THEN greatest(99, agefrom) ELSE ageto END AS last FROM current WHERE agefrom <= ageto
), ages AS (
  SELECT country, year, sex, agefrom, ageto, heads / (last - agefrom + 1) AS heads, last - agefrom AS width, yr_sch, unnest(range(agefrom, last + 1)) AS age FROM bands
), counted AS (
  SELECT * FROM ages QUALIFY row_number() OVER (PARTITION BY country, year, sex, age ORDER BY width, agefrom DESC, ageto) = 1
)
SELECT country, year, sex, CASE WHEN age < 25 THEN 'under_25' WHEN age < 65 THEN '25_64' ELSE '65_over' END AS age_group,
       sum(heads) AS population, sum(heads * yr_sch) / nullif(sum(heads) FILTER (WHERE yr_sch IS NOT NULL), 0) AS years_total
FROM counted GROUP BY ALL
