-- For each expected energy column: present, filled and blank accepted lines.
WITH g AS (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL), c AS (SELECT count(*) AS total FROM g), l AS (
  SELECT 'biofuel' AS source, 'consumption' AS measure, true AS present, (SELECT count(biofuel_consumption) FROM g) AS filled
  UNION ALL SELECT 'biofuel' AS source, 'production' AS measure, true AS present, (SELECT count(biofuel_production) FROM g) AS filled
  UNION ALL SELECT 'biofuel' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(biofuel_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'biofuel' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(biofuel_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'biofuel' AS source, 'electricity' AS measure, true AS present, (SELECT count(biofuel_electricity) FROM g) AS filled
  UNION ALL SELECT 'biofuel' AS source, 'share_elec' AS measure, true AS present, (SELECT count(biofuel_share_elec) FROM g) AS filled
  UNION ALL SELECT 'coal' AS source, 'consumption' AS measure, true AS present, (SELECT count(coal_consumption) FROM g) AS filled
  UNION ALL SELECT 'coal' AS source, 'production' AS measure, true AS present, (SELECT count(coal_production) FROM g) AS filled
  UNION ALL SELECT 'coal' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(coal_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'coal' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(coal_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'coal' AS source, 'electricity' AS measure, true AS present, (SELECT count(coal_electricity) FROM g) AS filled
  UNION ALL SELECT 'coal' AS source, 'share_elec' AS measure, true AS present, (SELECT count(coal_share_elec) FROM g) AS filled
  UNION ALL SELECT 'solar' AS source, 'consumption' AS measure, true AS present, (SELECT count(solar_consumption) FROM g) AS filled
  UNION ALL SELECT 'solar' AS source, 'production' AS measure, true AS present, (SELECT count(solar_production) FROM g) AS filled
  UNION ALL SELECT 'solar' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(solar_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'solar' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(solar_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'solar' AS source, 'electricity' AS measure, true AS present, (SELECT count(solar_electricity) FROM g) AS filled
  UNION ALL SELECT 'solar' AS source, 'share_elec' AS measure, true AS present, (SELECT count(solar_share_elec) FROM g) AS filled
  UNION ALL SELECT 'wind' AS source, 'consumption' AS measure, true AS present, (SELECT count(wind_consumption) FROM g) AS filled
  UNION ALL SELECT 'wind' AS source, 'production' AS measure, true AS present, (SELECT count(wind_production) FROM g) AS filled
  UNION ALL SELECT 'wind' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(wind_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'wind' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(wind_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'wind' AS source, 'electricity' AS measure, true AS present, (SELECT count(wind_electricity) FROM g) AS filled
  UNION ALL SELECT 'wind' AS source, 'share_elec' AS measure, true AS present, (SELECT count(wind_share_elec) FROM g) AS filled
  UNION ALL SELECT 'gas' AS source, 'consumption' AS measure, true AS present, (SELECT count(gas_consumption) FROM g) AS filled
  UNION ALL SELECT 'gas' AS source, 'production' AS measure, true AS present, (SELECT count(gas_production) FROM g) AS filled
  UNION ALL SELECT 'gas' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(gas_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'gas' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(gas_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'gas' AS source, 'electricity' AS measure, true AS present, (SELECT count(gas_electricity) FROM g) AS filled
  UNION ALL SELECT 'gas' AS source, 'share_elec' AS measure, true AS present, (SELECT count(gas_share_elec) FROM g) AS filled
  UNION ALL SELECT 'fossil_fuel' AS source, 'consumption' AS measure, true AS present, (SELECT count(fossil_fuel_consumption) FROM g) AS filled
  UNION ALL SELECT 'fossil_fuel' AS source, 'production' AS measure, true AS present, (SELECT count(fossil_fuel_production) FROM g) AS filled
  UNION ALL SELECT 'fossil_fuel' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(fossil_fuel_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'fossil_fuel' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(fossil_fuel_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'fossil_fuel' AS source, 'electricity' AS measure, false AS present, 0 AS filled
  UNION ALL SELECT 'fossil_fuel' AS source, 'share_elec' AS measure, false AS present, 0 AS filled
  UNION ALL SELECT 'hydro' AS source, 'consumption' AS measure, true AS present, (SELECT count(hydro_consumption) FROM g) AS filled
  UNION ALL SELECT 'hydro' AS source, 'production' AS measure, true AS present, (SELECT count(hydro_production) FROM g) AS filled
  UNION ALL SELECT 'hydro' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(hydro_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'hydro' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(hydro_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'hydro' AS source, 'electricity' AS measure, true AS present, (SELECT count(hydro_electricity) FROM g) AS filled
  UNION ALL SELECT 'hydro' AS source, 'share_elec' AS measure, true AS present, (SELECT count(hydro_share_elec) FROM g) AS filled
  UNION ALL SELECT 'nuclear' AS source, 'consumption' AS measure, true AS present, (SELECT count(nuclear_consumption) FROM g) AS filled
  UNION ALL SELECT 'nuclear' AS source, 'production' AS measure, true AS present, (SELECT count(nuclear_production) FROM g) AS filled
  UNION ALL SELECT 'nuclear' AS source, 'prod_change_twh' AS measure, true AS present, (SELECT count(nuclear_prod_change_twh) FROM g) AS filled
  UNION ALL SELECT 'nuclear' AS source, 'cons_change_twh' AS measure, true AS present, (SELECT count(nuclear_cons_change_twh) FROM g) AS filled
  UNION ALL SELECT 'nuclear' AS source, 'electricity' AS measure, true AS present, (SELECT count(nuclear_electricity) FROM g) AS filled
  UNION ALL SELECT 'nuclear' AS source, 'share_elec' AS measure, true AS present, (SELECT count(nuclear_share_elec) FROM g) AS filled
) SELECT l.source, l.measure, l.present, l.filled AS filled_lines, c.total - l.filled AS blank_lines FROM l CROSS JOIN c
