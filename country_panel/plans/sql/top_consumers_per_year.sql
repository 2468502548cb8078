-- Ten highest-consuming countries per year, ties kept.
WITH l AS (UNPIVOT (SELECT file_name, line_no, country, year, biofuel_consumption, coal_consumption, solar_consumption, wind_consumption,
                           gas_consumption, fossil_fuel_consumption, hydro_consumption, nuclear_consumption FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL AND year IS NOT NULL))
           ON COLUMNS(* EXCLUDE (file_name, line_no, country, year)) INTO NAME col VALUE v),
     c AS (SELECT country, year, sum(v) AS consumption FROM l GROUP BY country, year),
     r AS (SELECT year, country, consumption, rank() OVER (PARTITION BY year ORDER BY consumption DESC) AS rank FROM c)
SELECT year, country, consumption, rank FROM r WHERE rank <= 10
