-- Spearman rank correlation per source of country production totals with mean 2010 schooling.
WITH t AS (UNPIVOT (SELECT country, sum(biofuel_production) AS biofuel, sum(coal_production) AS coal, sum(solar_production) AS solar, sum(wind_production) AS wind, sum(gas_production) AS gas, sum(fossil_fuel_production) AS fossil_fuel, sum(hydro_production) AS hydro, sum(nuclear_production) AS nuclear FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL) GROUP BY country)
           ON biofuel, coal, solar, wind, gas, fossil_fuel, hydro, nuclear INTO NAME source VALUE xv),
     m AS (SELECT country, avg(yr_sch) AS yv FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) WHERE year = 2010 GROUP BY country HAVING avg(yr_sch) IS NOT NULL),
     j AS (SELECT t.source, t.country, t.xv, m.yv FROM t JOIN m USING (country) WHERE t.xv IS NOT NULL),
     r AS (SELECT source,
                  (rank() OVER (PARTITION BY source ORDER BY xv) + count(*) OVER (PARTITION BY source, xv) - 1) / 2.0
                    + (rank() OVER (PARTITION BY source ORDER BY xv)) / 2.0 AS x,
                  (rank() OVER (PARTITION BY source ORDER BY yv) + count(*) OVER (PARTITION BY source, yv) - 1) / 2.0
                    + (rank() OVER (PARTITION BY source ORDER BY yv)) / 2.0 AS y
           FROM j),
     st AS (SELECT source, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS spearman, count(*) AS countries FROM r GROUP BY source),
     o AS (SELECT * FROM (VALUES ('biofuel'), ('coal'), ('solar'), ('wind'), ('gas'), ('fossil_fuel'), ('hydro'), ('nuclear')) s(source))
SELECT o.source, st.spearman, coalesce(st.countries, 0) AS countries FROM o LEFT JOIN st USING (source)
