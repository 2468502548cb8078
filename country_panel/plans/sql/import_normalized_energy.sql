-- Long energy facts from the stored tables through the bridge, crossed measures undone, NaN as NULL.
WITH s AS (
  SELECT id AS producao_id, 'biofuel' AS source, ano, pais_id, biocombustivel AS fid FROM producao
  UNION ALL SELECT id AS producao_id, 'coal' AS source, ano, pais_id, carvao AS fid FROM producao
  UNION ALL SELECT id AS producao_id, 'solar' AS source, ano, pais_id, solar AS fid FROM producao
  UNION ALL SELECT id AS producao_id, 'wind' AS source, ano, pais_id, eolica AS fid FROM producao
  UNION ALL SELECT id AS producao_id, 'gas' AS source, ano, pais_id, gas AS fid FROM producao
  UNION ALL SELECT id AS producao_id, 'fossil_fuel' AS source, ano, pais_id, combustivel_fossil AS fid FROM producao
  UNION ALL SELECT id AS producao_id, 'hydro' AS source, ano, pais_id, hidro AS fid FROM producao
  UNION ALL SELECT id AS producao_id, 'nuclear' AS source, ano, pais_id, nuclear AS fid FROM producao
)
SELECT s.producao_id, s.source, pa.nome AS country, s.ano AS year,
       CASE WHEN isnan(e.consumo) THEN NULL ELSE e.consumo END AS production, CASE WHEN isnan(e.producao) THEN NULL ELSE e.producao END AS consumption,
       CASE WHEN isnan(e.mudanca_anual_consumo) THEN NULL ELSE e.mudanca_anual_consumo END AS production_change, CASE WHEN isnan(e.mudanca_anual_producao) THEN NULL ELSE e.mudanca_anual_producao END AS consumption_change,
       CASE WHEN isnan(l.producao) THEN NULL ELSE l.producao END AS electricity, CASE WHEN isnan(l.porcentagem) THEN NULL ELSE l.porcentagem END AS electricity_share
FROM s LEFT JOIN fonte f ON f.id = s.fid LEFT JOIN energia e ON e.id = f.energia
LEFT JOIN eletricidade l ON l.id = f.eletricidade LEFT JOIN pais pa ON pa.id = s.pais_id
