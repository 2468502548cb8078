-- Reported yearly production change against the difference of consecutive current lines.
WITH c AS (SELECT * FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL AND year IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1),
l AS (
  SELECT country, year, 'biofuel' AS source, biofuel_production AS p, biofuel_prod_change_twh AS d FROM c
  UNION ALL SELECT country, year, 'coal' AS source, coal_production AS p, coal_prod_change_twh AS d FROM c
  UNION ALL SELECT country, year, 'solar' AS source, solar_production AS p, solar_prod_change_twh AS d FROM c
  UNION ALL SELECT country, year, 'wind' AS source, wind_production AS p, wind_prod_change_twh AS d FROM c
  UNION ALL SELECT country, year, 'gas' AS source, gas_production AS p, gas_prod_change_twh AS d FROM c
  UNION ALL SELECT country, year, 'fossil_fuel' AS source, fossil_fuel_production AS p, fossil_fuel_prod_change_twh AS d FROM c
  UNION ALL SELECT country, year, 'hydro' AS source, hydro_production AS p, hydro_prod_change_twh AS d FROM c
  UNION ALL SELECT country, year, 'nuclear' AS source, nuclear_production AS p, nuclear_prod_change_twh AS d FROM c
)
SELECT a.country, a.source, a.year, a.d AS reported, a.p - b.p AS computed, a.d - (a.p - b.p) AS difference
FROM l a JOIN l b ON b.country = a.country AND b.source = a.source AND b.year = a.year - 1
WHERE a.p IS NOT NULL AND a.d IS NOT NULL AND b.p IS NOT NULL
