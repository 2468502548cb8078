-- Per source: Pearson correlation of country production totals with 2010 cohort schooling.
WITH en AS (
  SELECT DISTINCT file_name, line_no, country,
         biofuel_production, coal_production, solar_production, wind_production, gas_production,
         fossil_fuel_production, hydro_production, nuclear_production
  FROM energy_rows WHERE country IS NOT NULL
), totals AS (
  SELECT country,
         sum(biofuel_production) AS biofuel, sum(coal_production) AS coal, sum(solar_production) AS solar,
         sum(wind_production) AS wind, sum(gas_production) AS gas, sum(fossil_fuel_production) AS fossil_fuel,
         sum(hydro_production) AS hydro, sum(nuclear_production) AS nuclear
  FROM en GROUP BY country
), cohorts AS (
  SELECT DISTINCT file_name, line_no, country, yr_sch
  FROM education_rows WHERE year = 2010 AND country IS NOT NULL AND pop IS NOT NULL
), pairs AS (
  SELECT * FROM cohorts JOIN totals USING (country)
), long AS (
  SELECT 'biofuel' AS source, biofuel AS x, yr_sch AS y FROM pairs
  UNION ALL SELECT 'coal', coal, yr_sch FROM pairs
  UNION ALL SELECT 'solar', solar, yr_sch FROM pairs
  UNION ALL SELECT 'wind', wind, yr_sch FROM pairs
  UNION ALL SELECT 'gas', gas, yr_sch FROM pairs
  UNION ALL SELECT 'fossil_fuel', fossil_fuel, yr_sch FROM pairs
  UNION ALL SELECT 'hydro', hydro, yr_sch FROM pairs
  UNION ALL SELECT 'nuclear', nuclear, yr_sch FROM pairs
), stats AS (
  SELECT source,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlation
  FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY source
), labels AS (
  SELECT * FROM (VALUES ('biofuel', 1), ('coal', 2), ('solar', 3), ('wind', 4), ('gas', 5),
                        ('fossil_fuel', 6), ('hydro', 7), ('nuclear', 8)) v(source, k)
)
SELECT l.source, s.correlation FROM labels l LEFT JOIN stats s USING (source)
ORDER BY s.correlation DESC NULLS FIRST, l.k
