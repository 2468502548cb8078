-- Stored-layout schooling gain: each source key is looked up once, as an energy or an electricity row.
WITH keys AS (
  UNPIVOT (FROM producao SELECT pais_id, biocombustivel, carvao, solar, eolica, gas, combustivel_fossil, hidro, nuclear WHERE ano BETWEEN 1970 AND 2010)
  ON biocombustivel, carvao, solar, eolica, gas, combustivel_fossil, hidro, nuclear INTO NAME slot VALUE id
), measured AS (
  SELECT pais_id, slot, producao FROM keys JOIN energia USING (id) WHERE slot NOT IN ('hidro', 'nuclear')
  UNION ALL
  SELECT pais_id, slot, producao FROM keys JOIN eletricidade USING (id) WHERE slot IN ('hidro', 'nuclear')
), totals AS (
  SELECT pais_id, slot, sum(producao) AS total FROM measured GROUP BY pais_id, slot
), wide AS (
  SELECT pais_id, any_value(total) FILTER (slot = 'biocombustivel') AS total_biocombustivel,
         any_value(total) FILTER (slot = 'carvao') AS total_carvao,
         any_value(total) FILTER (slot = 'solar') AS total_solar,
         any_value(total) FILTER (slot = 'eolica') AS total_eolica,
         any_value(total) FILTER (slot = 'gas') AS total_gas,
         any_value(total) FILTER (slot = 'combustivel_fossil') AS total_combustivel_fossil,
         any_value(total) FILTER (slot = 'hidro') AS total_hidro,
         any_value(total) FILTER (slot = 'nuclear') AS total_nuclear
  FROM totals GROUP BY pais_id HAVING count(total) = 8
), schooling AS (
  SELECT pais_id, ano, avg(media_anos_estudo) AS anos
  FROM populacao JOIN media_estudo ON populacao_id = populacao.id GROUP BY pais_id, ano
)
SELECT nome AS pais, late.anos - early.anos AS diferenca_media_estudo, wide.* EXCLUDE (pais_id)
FROM wide JOIN pais ON pais.id = pais_id
JOIN schooling AS early ON early.pais_id = wide.pais_id AND early.ano = 2000
JOIN schooling AS late ON late.pais_id = wide.pais_id AND late.ano = 2010
WHERE late.anos - early.anos IS NOT NULL
ORDER BY diferenca_media_estudo DESC, pais
