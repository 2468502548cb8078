-- Stored-layout combined rank: summed renewable slot keys and mean schooling, 1980-2010.
WITH r AS (
  SELECT pa.nome AS pais,
         avg(coalesce(p.biocombustivel, 0) + coalesce(p.solar, 0) + coalesce(p.eolica, 0) + coalesce(p.hidro, 0))
           AS media_producao_renovavel
  FROM producao p JOIN pais pa ON pa.id = p.pais_id
  WHERE p.ano BETWEEN 1980 AND 2010
  GROUP BY pa.id, pa.nome
), e AS (
  SELECT pa.nome AS pais, avg(m.media_anos_estudo) AS media_anos_estudo
  FROM populacao p JOIN media_estudo m ON m.populacao_id = p.id JOIN pais pa ON pa.id = p.pais_id
  WHERE p.ano BETWEEN 1980 AND 2010
  GROUP BY pa.id, pa.nome
), r1 AS (
  SELECT *, rank() OVER (ORDER BY round(media_producao_renovavel, 9) DESC NULLS FIRST) AS a FROM r
), r2 AS (
  SELECT *, rank() OVER (ORDER BY round(media_anos_estudo, 9) DESC NULLS FIRST) AS b FROM e
)
SELECT pais, media_producao_renovavel, media_anos_estudo, (a + b) / 2.0 AS ranking_combinado
FROM r1 JOIN r2 USING (pais)
ORDER BY ranking_combinado, pais
