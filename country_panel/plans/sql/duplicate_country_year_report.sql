-- Country-years described by two or more accepted energy lines.
WITH g AS (SELECT *, row(biofuel_consumption, biofuel_production, biofuel_prod_change_twh, biofuel_cons_change_twh, biofuel_electricity, biofuel_share_elec, coal_consumption, coal_production, coal_prod_change_twh, coal_cons_change_twh, coal_electricity, coal_share_elec, solar_consumption, solar_production, solar_prod_change_twh, solar_cons_change_twh, solar_electricity, solar_share_elec, wind_consumption, wind_production, wind_prod_change_twh, wind_cons_change_twh, wind_electricity, wind_share_elec, gas_consumption, gas_production, gas_prod_change_twh, gas_cons_change_twh, gas_electricity, gas_share_elec, fossil_fuel_consumption, fossil_fuel_production, fossil_fuel_prod_change_twh, fossil_fuel_cons_change_twh, hydro_consumption, hydro_production, hydro_prod_change_twh, hydro_cons_change_twh, hydro_electricity, hydro_share_elec, nuclear_consumption, nuclear_production, nuclear_prod_change_twh, nuclear_cons_change_twh, nuclear_electricity, nuclear_share_elec) AS m FROM (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL))
SELECT country, year, count(*) AS lines, min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered,
       count(DISTINCT m) = 1 AS identical
FROM g GROUP BY country, year HAVING count(*) >= 2
