-- Mean of the renewables rank and the schooling rank, 1980-2010, ranked before joining.
WITH en AS (
  SELECT DISTINCT file_name, line_no, country,
         biofuel_production AS b, solar_production AS s, wind_production AS w, hydro_production AS h
  FROM energy_rows WHERE country IS NOT NULL AND year BETWEEN 1980 AND 2010
), ren AS (
  SELECT country, avg(coalesce(b, 0) + coalesce(s, 0) + coalesce(w, 0) + coalesce(h, 0)) AS avg_renewable
  FROM en GROUP BY country
), edu AS (
  SELECT DISTINCT file_name, line_no, country, yr_sch
  FROM education_rows
  WHERE country IS NOT NULL AND pop IS NOT NULL AND year BETWEEN 1980 AND 2010
), sch AS (
  SELECT country, avg(yr_sch) AS avg_schooling FROM edu GROUP BY country
), r1 AS (
  SELECT country, avg_renewable, rank() OVER (ORDER BY round(avg_renewable, 9) DESC NULLS FIRST) AS a FROM ren
), r2 AS (
  SELECT country, avg_schooling, rank() OVER (ORDER BY round(avg_schooling, 9) DESC NULLS FIRST) AS b FROM sch
)
SELECT country, avg_renewable, avg_schooling, (a + b) / 2.0 AS combined_rank
FROM r1 JOIN r2 USING (country)
ORDER BY combined_rank, country
