-- Countries by total consumption over all sources and years, one row per 2010 cohort line.
WITH en AS (
  SELECT DISTINCT file_name, line_no, country,
         biofuel_consumption AS a1, coal_consumption AS a2, solar_consumption AS a3, wind_consumption AS a4,
         gas_consumption AS a5, fossil_fuel_consumption AS a6, hydro_consumption AS a7, nuclear_consumption AS a8
  FROM energy_rows WHERE country IS NOT NULL
), totals AS (
  SELECT country,
         CASE WHEN count(a1) + count(a2) + count(a3) + count(a4) + count(a5) + count(a6) + count(a7) + count(a8) > 0
              THEN sum(coalesce(a1, 0) + coalesce(a2, 0) + coalesce(a3, 0) + coalesce(a4, 0)
                       + coalesce(a5, 0) + coalesce(a6, 0) + coalesce(a7, 0) + coalesce(a8, 0)) END AS total
  FROM en GROUP BY country
), cohorts AS (
  SELECT DISTINCT file_name, line_no, country, yr_sch
  FROM education_rows
  WHERE year = 2010 AND country IS NOT NULL AND pop IS NOT NULL
)
SELECT t.country, t.total AS total_consumption, c.yr_sch AS years_total
FROM totals t LEFT JOIN cohorts c ON c.country = t.country
ORDER BY total_consumption DESC NULLS FIRST, t.country, years_total
