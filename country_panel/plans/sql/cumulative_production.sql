-- Running total of production per country and source.
WITH py AS (SELECT country, year, sum(biofuel_production) AS biofuel, sum(coal_production) AS coal, sum(solar_production) AS solar, sum(wind_production) AS wind, sum(gas_production) AS gas, sum(fossil_fuel_production) AS fossil_fuel, sum(hydro_production) AS hydro, sum(nuclear_production) AS nuclear FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL AND year IS NOT NULL) GROUP BY country, year),
     l AS (SELECT country, year, 'biofuel' AS source, biofuel AS p FROM py UNION ALL SELECT country, year, 'coal' AS source, coal AS p FROM py UNION ALL SELECT country, year, 'solar' AS source, solar AS p FROM py UNION ALL SELECT country, year, 'wind' AS source, wind AS p FROM py UNION ALL SELECT country, year, 'gas' AS source, gas AS p FROM py UNION ALL SELECT country, year, 'fossil_fuel' AS source, fossil_fuel AS p FROM py UNION ALL SELECT country, year, 'hydro' AS source, hydro AS p FROM py UNION ALL SELECT country, year, 'nuclear' AS source, nuclear AS p FROM py)
SELECT country, source, year,
       sum(coalesce(p, 0)) OVER (PARTITION BY country, source ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM l
