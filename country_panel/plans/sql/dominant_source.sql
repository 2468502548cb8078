-- Largest-producing source per country-year; ties go to the earlier source.
WITH py AS (SELECT country, year, sum(biofuel_production) AS biofuel, sum(coal_production) AS coal, sum(solar_production) AS solar, sum(wind_production) AS wind, sum(gas_production) AS gas, sum(fossil_fuel_production) AS fossil_fuel, sum(hydro_production) AS hydro, sum(nuclear_production) AS nuclear FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL AND year IS NOT NULL) GROUP BY country, year),
     l AS (SELECT country, year, 'biofuel' AS source, biofuel AS p FROM py UNION ALL SELECT country, year, 'coal' AS source, coal AS p FROM py UNION ALL SELECT country, year, 'solar' AS source, solar AS p FROM py UNION ALL SELECT country, year, 'wind' AS source, wind AS p FROM py UNION ALL SELECT country, year, 'gas' AS source, gas AS p FROM py UNION ALL SELECT country, year, 'fossil_fuel' AS source, fossil_fuel AS p FROM py UNION ALL SELECT country, year, 'hydro' AS source, hydro AS p FROM py UNION ALL SELECT country, year, 'nuclear' AS source, nuclear AS p FROM py),
     k AS (SELECT *, CASE source WHEN 'biofuel' THEN 1 WHEN 'coal' THEN 2 WHEN 'solar' THEN 3 WHEN 'wind' THEN 4
                                 WHEN 'gas' THEN 5 WHEN 'fossil_fuel' THEN 6 WHEN 'hydro' THEN 7 ELSE 8 END AS k FROM l),
     t AS (SELECT country, year, sum(p) AS total FROM l GROUP BY country, year),
     b AS (SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY p DESC, k) AS pos FROM k WHERE p IS NOT NULL)
SELECT b.country, b.year, b.source, b.p AS production, CASE WHEN t.total <> 0 THEN b.p / t.total END AS share
FROM b JOIN t ON t.country = b.country AND t.year = b.year WHERE b.pos = 1
