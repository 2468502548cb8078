-- Correlation of yearly source production with mean schooling 0, 10 and 20 years later.
WITH p AS (UNPIVOT (SELECT country, year, sum(biofuel_production) AS biofuel, sum(coal_production) AS coal, sum(solar_production) AS solar, sum(wind_production) AS wind, sum(gas_production) AS gas, sum(fossil_fuel_production) AS fossil_fuel, sum(hydro_production) AS hydro, sum(nuclear_production) AS nuclear FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL) WHERE year IS NOT NULL GROUP BY country, year)
           ON biofuel, coal, solar, wind, gas, fossil_fuel, hydro, nuclear INTO NAME source VALUE x),
     m AS (SELECT country, year, avg(yr_sch) AS y FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country, year HAVING avg(yr_sch) IS NOT NULL),
     grid AS (SELECT s.source, g.lag FROM (VALUES ('biofuel'), ('coal'), ('solar'), ('wind'), ('gas'), ('fossil_fuel'), ('hydro'), ('nuclear')) s(source)
              CROSS JOIN (VALUES (0), (10), (20)) g(lag)),
     pr AS (SELECT grid.source, grid.lag, p.x, m.y FROM grid JOIN p ON p.source = grid.source
            JOIN m ON m.country = p.country AND m.year = p.year + grid.lag WHERE p.x IS NOT NULL),
     st AS (SELECT source, lag, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlation, count(*) AS pairs FROM pr GROUP BY source, lag)
SELECT grid.source, grid.lag::INTEGER AS lag, st.correlation, coalesce(st.pairs, 0) AS pairs
FROM grid LEFT JOIN st USING (source, lag)
