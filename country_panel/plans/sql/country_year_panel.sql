-- Mean schooling beside energy totals per exact country and year.
WITH e AS (SELECT country, year, avg(yr_sch) AS s, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country, year),
     l AS (UNPIVOT (SELECT file_name, line_no, country, year, biofuel_production, coal_production, solar_production, wind_production, gas_production, fossil_fuel_production, hydro_production, nuclear_production, biofuel_consumption, coal_consumption, solar_consumption, wind_consumption, gas_consumption, fossil_fuel_consumption, hydro_consumption, nuclear_consumption FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL) WHERE year IS NOT NULL)
           ON COLUMNS(* EXCLUDE (file_name, line_no, country, year)) INTO NAME col VALUE v),
     g0 AS (SELECT DISTINCT file_name, line_no, country, year FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL) WHERE year IS NOT NULL),
     gn AS (SELECT country, year, count(*) AS n FROM g0 GROUP BY country, year),
     lp AS (SELECT country, year, sum(v) FILTER (WHERE col LIKE '%_production') AS p,
                   sum(v) FILTER (WHERE col LIKE '%_consumption') AS c FROM l GROUP BY country, year),
     g AS (SELECT gn.country, gn.year, gn.n, lp.p, lp.c FROM gn LEFT JOIN lp ON lp.country = gn.country AND lp.year = gn.year)
SELECT coalesce(e.country, g.country) AS country, coalesce(e.year, g.year) AS year, e.s AS avg_schooling,
       g.p AS total_production, g.c AS total_consumption,
       coalesce(e.n, 0) AS education_lines, coalesce(g.n, 0) AS energy_lines
FROM e FULL OUTER JOIN g ON e.country = g.country AND e.year = g.year
