-- Stored-layout ranking by summed energia.consumo reached through the bridge, with 2010 cohorts.
WITH k AS (
  SELECT DISTINCT id AS producao_id, pais_id, fid
  FROM (SELECT id, pais_id,
               unnest([biocombustivel, carvao, solar, eolica, gas, combustivel_fossil, hidro, nuclear]) AS fid
        FROM producao)
  WHERE fid IS NOT NULL
), t AS (
  SELECT k.pais_id, sum(e.consumo) AS consumo_total
  FROM k JOIN fonte f ON f.id = k.fid JOIN energia e ON e.id = f.energia
  GROUP BY k.pais_id
), c AS (
  SELECT p.pais_id, m.media_anos_estudo
  FROM populacao p JOIN media_estudo m ON m.populacao_id = p.id
  WHERE p.ano = 2010
)
SELECT pa.nome, t.consumo_total, c.media_anos_estudo
FROM t JOIN pais pa ON pa.id = t.pais_id LEFT JOIN c ON c.pais_id = t.pais_id
ORDER BY t.consumo_total DESC NULLS FIRST, pa.nome, c.media_anos_estudo
