-- Stored-layout correlation of summed slot keys with 2010 cohort schooling.
WITH s AS (
  SELECT pais_id,
         sum(biocombustivel)::DOUBLE AS bio, sum(carvao)::DOUBLE AS carvao, sum(solar)::DOUBLE AS solar,
         sum(eolica)::DOUBLE AS eolica, sum(gas)::DOUBLE AS gas, sum(combustivel_fossil)::DOUBLE AS fossil,
         sum(hidro)::DOUBLE AS hidro, sum(nuclear)::DOUBLE AS nuclear
  FROM producao GROUP BY pais_id
), c AS (
  SELECT p.pais_id, m.media_anos_estudo AS y
  FROM populacao p JOIN media_estudo m ON m.populacao_id = p.id WHERE p.ano = 2010
), p AS (
  SELECT * FROM s JOIN c USING (pais_id)
), l AS (
  SELECT 'bio' AS fonte, bio AS x, y FROM p
  UNION ALL SELECT 'carvao', carvao, y FROM p
  UNION ALL SELECT 'solar', solar, y FROM p
  UNION ALL SELECT 'eolica', eolica, y FROM p
  UNION ALL SELECT 'gas', gas, y FROM p
  UNION ALL SELECT 'fossil', fossil, y FROM p
  UNION ALL SELECT 'hidro', hidro, y FROM p
  UNION ALL SELECT 'nuclear', nuclear, y FROM p
), agg AS (
  SELECT fonte, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlacao
  FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY fonte
), labels AS (
  SELECT * FROM (VALUES ('bio', 1), ('carvao', 2), ('solar', 3), ('eolica', 4), ('gas', 5),
                        ('fossil', 6), ('hidro', 7), ('nuclear', 8)) v(fonte, k)
)
SELECT labels.fonte, agg.correlacao FROM labels LEFT JOIN agg USING (fonte)
ORDER BY agg.correlacao DESC NULLS FIRST, labels.k
