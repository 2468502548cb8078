-- Gain in mean schooling 2000 -> 2010 per country, beside 1970-2010 energy totals per source.
WITH edu AS (
  SELECT DISTINCT file_name, line_no, country, year, yr_sch
  FROM education_rows
  WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL AND year IN (2000, 2010)
), means AS (
  SELECT country,
         avg(yr_sch) FILTER (WHERE year = 2010) - avg(yr_sch) FILTER (WHERE year = 2000) AS schooling_gain
  FROM edu GROUP BY country
), en AS (
  SELECT DISTINCT file_name, line_no, country, year,
         biofuel_production, coal_production, solar_production, wind_production, gas_production,
         fossil_fuel_production, hydro_electricity, nuclear_electricity
  FROM energy_rows WHERE country IS NOT NULL
), totals AS (
  SELECT country,
         sum(biofuel_production) AS total_biofuel, sum(coal_production) AS total_coal,
         sum(solar_production) AS total_solar, sum(wind_production) AS total_wind,
         sum(gas_production) AS total_gas, sum(fossil_fuel_production) AS total_fossil_fuel,
         sum(hydro_electricity) AS total_hydro, sum(nuclear_electricity) AS total_nuclear
  FROM en WHERE year BETWEEN 1970 AND 2010 GROUP BY country
)
SELECT m.country, m.schooling_gain, t.total_biofuel, t.total_coal, t.total_solar, t.total_wind,
       t.total_gas, t.total_fossil_fuel, t.total_hydro, t.total_nuclear
FROM means m JOIN totals t ON t.country = m.country
WHERE m.schooling_gain IS NOT NULL AND t.total_biofuel IS NOT NULL AND t.total_coal IS NOT NULL
  AND t.total_solar IS NOT NULL AND t.total_wind IS NOT NULL AND t.total_gas IS NOT NULL
  AND t.total_fossil_fuel IS NOT NULL AND t.total_hydro IS NOT NULL AND t.total_nuclear IS NOT NULL
ORDER BY m.schooling_gain DESC, m.country
