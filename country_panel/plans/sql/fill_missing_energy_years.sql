-- Yearly production series with gaps filled by straight-line interpolation.
WITH py AS (SELECT country, year, sum(biofuel_production) AS biofuel, sum(coal_production) AS coal, sum(solar_production) AS solar, sum(wind_production) AS wind, sum(gas_production) AS gas, sum(fossil_fuel_production) AS fossil_fuel, sum(hydro_production) AS hydro, sum(nuclear_production) AS nuclear FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL AND year IS NOT NULL) GROUP BY country, year),
     l AS (SELECT * FROM (SELECT country, year, 'biofuel' AS source, biofuel AS p FROM py UNION ALL SELECT country, year, 'coal' AS source, coal AS p FROM py UNION ALL SELECT country, year, 'solar' AS source, solar AS p FROM py UNION ALL SELECT country, year, 'wind' AS source, wind AS p FROM py UNION ALL SELECT country, year, 'gas' AS source, gas AS p FROM py UNION ALL SELECT country, year, 'fossil_fuel' AS source, fossil_fuel AS p FROM py UNION ALL SELECT country, year, 'hydro' AS source, hydro AS p FROM py UNION ALL SELECT country, year, 'nuclear' AS source, nuclear AS p FROM py) WHERE p IS NOT NULL),
     s AS (SELECT country, source, min(year) AS lo, max(year) AS hi FROM l GROUP BY country, source),
     y AS (SELECT country, source, unnest(range(lo, hi + 1)) AS year FROM s),
     a AS (SELECT y.country, y.source, y.year, l.p,
                  (SELECT max(year) FROM l x WHERE x.country = y.country AND x.source = y.source AND x.year <= y.year) AS y0,
                  (SELECT min(year) FROM l x WHERE x.country = y.country AND x.source = y.source AND x.year >= y.year) AS y1
           FROM y LEFT JOIN l ON l.country = y.country AND l.source = y.source AND l.year = y.year)
SELECT a.country, a.source, a.year::INTEGER AS year,
       CASE WHEN a.p IS NOT NULL THEN a.p ELSE p0.p + (p1.p - p0.p) * (a.year - a.y0) / (a.y1 - a.y0) END AS production,
       a.p IS NULL AS filled
FROM a JOIN l p0 ON p0.country = a.country AND p0.source = a.source AND p0.year = a.y0
       JOIN l p1 ON p1.country = a.country AND p1.source = a.source AND p1.year = a.y1
