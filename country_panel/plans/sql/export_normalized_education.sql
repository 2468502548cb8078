-- Accepted education lines as cohort rows keyed by their delivery-order row number.
WITH lines AS (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL), dim AS (SELECT id AS country_id, nome AS country FROM pais UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM pais) + row_number() OVER (ORDER BY nome), nome FROM (SELECT country AS nome FROM education_rows WHERE country IS NOT NULL UNION SELECT country FROM energy_rows WHERE country IS NOT NULL) WHERE nome NOT IN (SELECT nome FROM pais))
SELECT row_number() OVER (ORDER BY l.delivered_at, l.file_name, l.line_no) AS id, l.year AS ano, l.sex AS sexo,
       CASE WHEN l.agefrom IS NULL OR l.ageto IS NULL THEN NULL ELSE l.agefrom::VARCHAR || '_' || l.ageto::VARCHAR END AS faixa_etaria,
       trunc(l.pop)::BIGINT * 1000 AS quantidade, d.country_id AS pais_id
FROM lines l JOIN dim d ON d.country = l.country
