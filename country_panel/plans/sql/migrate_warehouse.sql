-- Per country, facts of the stored tables and of delivered lines, with totals over both.
WITH edu AS (
  SELECT DISTINCT file_name, line_no, country, trunc(pop)::BIGINT * 1000 AS population
  FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL
), en AS (
  SELECT DISTINCT file_name, line_no, country, [biofuel_production, coal_production, solar_production, wind_production, gas_production, fossil_fuel_production, hydro_production, nuclear_production] AS production, [biofuel_consumption, coal_consumption, solar_consumption, wind_consumption, gas_consumption, fossil_fuel_consumption, hydro_consumption, nuclear_consumption] AS consumption
  FROM energy_rows WHERE country IS NOT NULL
), slots AS (
  SELECT pais_id, unnest([biocombustivel, carvao, solar, eolica, gas, combustivel_fossil, hidro, nuclear]) AS fid FROM producao
), education AS (
  SELECT nome AS country, 1 AS stored, quantidade AS population FROM populacao JOIN pais ON pais.id = pais_id
  UNION ALL SELECT country, 0, population FROM edu
), energy AS (
  SELECT nome AS country, 1 AS stored, CASE WHEN NOT isnan(e.consumo) THEN e.consumo END AS production, CASE WHEN NOT isnan(e.producao) THEN e.producao END AS consumption
  FROM slots JOIN pais ON pais.id = pais_id LEFT JOIN fonte f ON f.id = fid LEFT JOIN energia e ON e.id = f.energia
  UNION ALL SELECT country, 0, unnest(production), unnest(consumption) FROM en
), names AS (
  SELECT nome AS country, min(id) AS country_id FROM pais GROUP BY nome
  UNION ALL
  SELECT country, (SELECT max(id) FROM pais) + row_number() OVER (ORDER BY country)
  FROM (SELECT country FROM edu UNION SELECT country FROM en) WHERE country NOT IN (SELECT nome FROM pais)
), a AS (SELECT country, sum(stored) AS stored, count(*) - sum(stored) AS loaded, sum(population) AS population FROM education GROUP BY country),
b AS (SELECT country, sum(stored) AS stored, count(*) - sum(stored) AS loaded, sum(production) AS production, sum(consumption) AS consumption FROM energy GROUP BY country)
SELECT country, country_id, coalesce(a.stored, 0)::BIGINT AS stored_education, coalesce(a.loaded, 0)::BIGINT AS loaded_education,
       coalesce(b.stored, 0)::BIGINT AS stored_energy, coalesce(b.loaded, 0)::BIGINT AS loaded_energy, a.population::BIGINT AS population, production, consumption
FROM names LEFT JOIN a USING (country) LEFT JOIN b USING (country)
