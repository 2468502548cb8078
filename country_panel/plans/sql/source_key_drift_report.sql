-- Slots where matching ids directly disagrees with the bridge references.
WITH s AS (
  SELECT id AS producao_id, 'biocombustivel' AS source, biocombustivel AS fonte_id FROM producao WHERE biocombustivel IS NOT NULL
  UNION ALL SELECT id AS producao_id, 'carvao' AS source, carvao AS fonte_id FROM producao WHERE carvao IS NOT NULL
  UNION ALL SELECT id AS producao_id, 'solar' AS source, solar AS fonte_id FROM producao WHERE solar IS NOT NULL
  UNION ALL SELECT id AS producao_id, 'eolica' AS source, eolica AS fonte_id FROM producao WHERE eolica IS NOT NULL
  UNION ALL SELECT id AS producao_id, 'gas' AS source, gas AS fonte_id FROM producao WHERE gas IS NOT NULL
  UNION ALL SELECT id AS producao_id, 'combustivel_fossil' AS source, combustivel_fossil AS fonte_id FROM producao WHERE combustivel_fossil IS NOT NULL
  UNION ALL SELECT id AS producao_id, 'hidro' AS source, hidro AS fonte_id FROM producao WHERE hidro IS NOT NULL
  UNION ALL SELECT id AS producao_id, 'nuclear' AS source, nuclear AS fonte_id FROM producao WHERE nuclear IS NOT NULL
)
SELECT s.producao_id, s.source, s.fonte_id, f.id IS NOT NULL AS fonte_found, f.energia AS energia_id, f.eletricidade AS eletricidade_id
FROM s LEFT JOIN fonte f ON f.id = s.fonte_id
WHERE f.id IS NULL OR f.energia IS DISTINCT FROM s.fonte_id OR (f.eletricidade IS NOT NULL AND f.eletricidade <> s.fonte_id)
