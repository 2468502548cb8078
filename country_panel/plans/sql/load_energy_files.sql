-- Accepted energy lines as eight source rows each, numbered in delivery order, with country ids.
WITH lines AS (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL),
dim AS (SELECT id AS country_id, nome AS country FROM pais UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM pais) + row_number() OVER (ORDER BY country), country FROM (SELECT DISTINCT country FROM lines WHERE country NOT IN (SELECT nome FROM pais))),
num AS (SELECT *, row_number() OVER (ORDER BY delivered_at, file_name, line_no) AS row_no FROM lines),
long AS (
  SELECT file_name, line_no, 'biofuel' AS source, row_no, 8 * (row_no - 1) + 1 AS source_id, country, year, biofuel_production AS production, biofuel_consumption AS consumption, biofuel_prod_change_twh AS production_change, biofuel_cons_change_twh AS consumption_change, biofuel_electricity AS electricity, biofuel_share_elec AS electricity_share FROM num
  UNION ALL SELECT file_name, line_no, 'coal' AS source, row_no, 8 * (row_no - 1) + 2 AS source_id, country, year, coal_production AS production, coal_consumption AS consumption, coal_prod_change_twh AS production_change, coal_cons_change_twh AS consumption_change, coal_electricity AS electricity, coal_share_elec AS electricity_share FROM num
  UNION ALL SELECT file_name, line_no, 'solar' AS source, row_no, 8 * (row_no - 1) + 3 AS source_id, country, year, solar_production AS production, solar_consumption AS consumption, solar_prod_change_twh AS production_change, solar_cons_change_twh AS consumption_change, solar_electricity AS electricity, solar_share_elec AS electricity_share FROM num
  UNION ALL SELECT file_name, line_no, 'wind' AS source, row_no, 8 * (row_no - 1) + 4 AS source_id, country, year, wind_production AS production, wind_consumption AS consumption, wind_prod_change_twh AS production_change, wind_cons_change_twh AS consumption_change, wind_electricity AS electricity, wind_share_elec AS electricity_share FROM num
  UNION ALL SELECT file_name, line_no, 'gas' AS source, row_no, 8 * (row_no - 1) + 5 AS source_id, country, year, gas_production AS production, gas_consumption AS consumption, gas_prod_change_twh AS production_change, gas_cons_change_twh AS consumption_change, gas_electricity AS electricity, gas_share_elec AS electricity_share FROM num
  UNION ALL SELECT file_name, line_no, 'fossil_fuel' AS source, row_no, 8 * (row_no - 1) + 6 AS source_id, country, year, fossil_fuel_production AS production, fossil_fuel_consumption AS consumption, fossil_fuel_prod_change_twh AS production_change, fossil_fuel_cons_change_twh AS consumption_change, NULL::DOUBLE AS electricity, NULL::DOUBLE AS electricity_share FROM num
  UNION ALL SELECT file_name, line_no, 'hydro' AS source, row_no, 8 * (row_no - 1) + 7 AS source_id, country, year, hydro_production AS production, hydro_consumption AS consumption, hydro_prod_change_twh AS production_change, hydro_cons_change_twh AS consumption_change, hydro_electricity AS electricity, hydro_share_elec AS electricity_share FROM num
  UNION ALL SELECT file_name, line_no, 'nuclear' AS source, row_no, 8 * (row_no - 1) + 8 AS source_id, country, year, nuclear_production AS production, nuclear_consumption AS consumption, nuclear_prod_change_twh AS production_change, nuclear_cons_change_twh AS consumption_change, nuclear_electricity AS electricity, nuclear_share_elec AS electricity_share FROM num
)
SELECT l.file_name, l.line_no, l.source, l.row_no, l.source_id, d.country_id, l.country, l.year, l.production, l.consumption,
       l.production_change, l.consumption_change, l.electricity, l.electricity_share
FROM long l JOIN dim d ON d.country = l.country
