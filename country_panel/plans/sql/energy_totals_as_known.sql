-- For each month, the lines current at its end among those delivered before that moment.
WITH lines AS (
  SELECT DISTINCT file_name, line_no, delivered_at, country, year,
         list_sum([biofuel_production, coal_production, solar_production, wind_production, gas_production, fossil_fuel_production, hydro_production, nuclear_production]) AS total
  FROM energy_rows WHERE country IS NOT NULL AND year IS NOT NULL
), months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(delivered_at)) FROM lines), (SELECT date_trunc('month', max(delivered_at)) FROM lines), INTERVAL 1 MONTH)) AS month
), known AS (
  SELECT month, country, year, total FROM months JOIN lines ON delivered_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, country, year ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT month::DATE AS month, country, count(*) AS years, sum(total) AS total_production FROM known GROUP BY ALL
