-- Eight rows per country: each source's totals and the lines reporting it.
WITH g AS (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL), l AS (
  SELECT country, 'biofuel', biofuel_production, biofuel_consumption, biofuel_electricity, biofuel_share_elec, (biofuel_consumption IS NOT NULL OR biofuel_production IS NOT NULL OR biofuel_prod_change_twh IS NOT NULL OR biofuel_cons_change_twh IS NOT NULL OR biofuel_electricity IS NOT NULL OR biofuel_share_elec IS NOT NULL) FROM g
  UNION ALL SELECT country, 'coal', coal_production, coal_consumption, coal_electricity, coal_share_elec, (coal_consumption IS NOT NULL OR coal_production IS NOT NULL OR coal_prod_change_twh IS NOT NULL OR coal_cons_change_twh IS NOT NULL OR coal_electricity IS NOT NULL OR coal_share_elec IS NOT NULL) FROM g
  UNION ALL SELECT country, 'solar', solar_production, solar_consumption, solar_electricity, solar_share_elec, (solar_consumption IS NOT NULL OR solar_production IS NOT NULL OR solar_prod_change_twh IS NOT NULL OR solar_cons_change_twh IS NOT NULL OR solar_electricity IS NOT NULL OR solar_share_elec IS NOT NULL) FROM g
  UNION ALL SELECT country, 'wind', wind_production, wind_consumption, wind_electricity, wind_share_elec, (wind_consumption IS NOT NULL OR wind_production IS NOT NULL OR wind_prod_change_twh IS NOT NULL OR wind_cons_change_twh IS NOT NULL OR wind_electricity IS NOT NULL OR wind_share_elec IS NOT NULL) FROM g
  UNION ALL SELECT country, 'gas', gas_production, gas_consumption, gas_electricity, gas_share_elec, (gas_consumption IS NOT NULL OR gas_production IS NOT NULL OR gas_prod_change_twh IS NOT NULL OR gas_cons_change_twh IS NOT NULL OR gas_electricity IS NOT NULL OR gas_share_elec IS NOT NULL) FROM g
  UNION ALL SELECT country, 'fossil_fuel', fossil_fuel_production, fossil_fuel_consumption, NULL::DOUBLE, NULL::DOUBLE, (fossil_fuel_consumption IS NOT NULL OR fossil_fuel_production IS NOT NULL OR fossil_fuel_prod_change_twh IS NOT NULL OR fossil_fuel_cons_change_twh IS NOT NULL) FROM g
  UNION ALL SELECT country, 'hydro', hydro_production, hydro_consumption, hydro_electricity, hydro_share_elec, (hydro_consumption IS NOT NULL OR hydro_production IS NOT NULL OR hydro_prod_change_twh IS NOT NULL OR hydro_cons_change_twh IS NOT NULL OR hydro_electricity IS NOT NULL OR hydro_share_elec IS NOT NULL) FROM g
  UNION ALL SELECT country, 'nuclear', nuclear_production, nuclear_consumption, nuclear_electricity, nuclear_share_elec, (nuclear_consumption IS NOT NULL OR nuclear_production IS NOT NULL OR nuclear_prod_change_twh IS NOT NULL OR nuclear_cons_change_twh IS NOT NULL OR nuclear_electricity IS NOT NULL OR nuclear_share_elec IS NOT NULL) FROM g
) SELECT country, source, sum(p) AS production, sum(c) AS consumption, sum(e) AS electricity, sum(sh) AS electricity_share_sum,
         count(*) FILTER (WHERE r) AS lines_reported
FROM l AS x(country, source, p, c, e, sh, r) GROUP BY country, source
