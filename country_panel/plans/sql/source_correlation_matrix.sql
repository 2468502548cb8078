-- Pairwise correlation of country production totals between sources.
WITH t AS (UNPIVOT (SELECT country, sum(biofuel_production) AS biofuel, sum(coal_production) AS coal, sum(solar_production) AS solar, sum(wind_production) AS wind, sum(gas_production) AS gas, sum(fossil_fuel_production) AS fossil_fuel, sum(hydro_production) AS hydro, sum(nuclear_production) AS nuclear FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL) GROUP BY country)
           ON biofuel, coal, solar, wind, gas, fossil_fuel, hydro, nuclear INTO NAME source VALUE v),
     o AS (SELECT * FROM (VALUES ('biofuel', 1), ('coal', 2), ('solar', 3), ('wind', 4), ('gas', 5), ('fossil_fuel', 6), ('hydro', 7), ('nuclear', 8)) s(source, k)),
     pairs AS (SELECT a.source AS source_a, b.source AS source_b FROM o a JOIN o b ON a.k < b.k),
     xy AS (SELECT pairs.*, ta.v AS x, tb.v AS y FROM pairs JOIN t ta ON ta.source = pairs.source_a
            JOIN t tb ON tb.source = pairs.source_b AND tb.country = ta.country WHERE ta.v IS NOT NULL AND tb.v IS NOT NULL),
     st AS (SELECT source_a, source_b, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlation, count(*) AS countries FROM xy GROUP BY source_a, source_b)
SELECT pairs.source_a, pairs.source_b, st.correlation, coalesce(st.countries, 0) AS countries
FROM pairs LEFT JOIN st USING (source_a, source_b)
