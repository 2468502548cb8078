-- Mean per-line renewable production per country, 1980-2010.
SELECT country, count(*) AS lines,
       avg(coalesce(biofuel_production, 0) + coalesce(solar_production, 0) + coalesce(wind_production, 0) + coalesce(hydro_production, 0)) AS avg_renewable
FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL) WHERE year BETWEEN 1980 AND 2010 GROUP BY country
