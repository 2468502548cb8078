-- Accepted energy lines as country-year rows holding their eight source keys.
WITH lines AS (SELECT DISTINCT * EXCLUDE (iso_code) FROM energy_rows WHERE country IS NOT NULL), dim AS (SELECT id AS country_id, nome AS country FROM pais UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM pais) + row_number() OVER (ORDER BY nome), nome FROM (SELECT country AS nome FROM education_rows WHERE country IS NOT NULL UNION SELECT country FROM energy_rows WHERE country IS NOT NULL) WHERE nome NOT IN (SELECT nome FROM pais)),
num AS (SELECT *, row_number() OVER (ORDER BY delivered_at, file_name, line_no) AS r FROM lines)
SELECT r AS id, year AS ano, d.country_id AS pais_id, 8 * (r - 1) + 1 AS biocombustivel, 8 * (r - 1) + 2 AS carvao,
       8 * (r - 1) + 3 AS solar, 8 * (r - 1) + 4 AS eolica, 8 * (r - 1) + 5 AS gas, 8 * (r - 1) + 6 AS combustivel_fossil,
       8 * (r - 1) + 7 AS hidro, 8 * (r - 1) + 8 AS nuclear
FROM num JOIN dim d ON d.country = num.country
