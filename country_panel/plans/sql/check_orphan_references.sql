-- References between the normalized tables that point at no existing row.
SELECT 'populacao' AS table_name, 'pais_id' AS column_name, id AS row_id, pais_id AS missing_id FROM populacao x WHERE pais_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pais y WHERE y.id = x.pais_id)
UNION ALL SELECT 'producao' AS table_name, 'pais_id' AS column_name, id AS row_id, pais_id AS missing_id FROM producao x WHERE pais_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pais y WHERE y.id = x.pais_id)
UNION ALL SELECT 'media_estudo' AS table_name, 'populacao_id' AS column_name, id AS row_id, populacao_id AS missing_id FROM media_estudo x WHERE populacao_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM populacao y WHERE y.id = x.populacao_id)
UNION ALL SELECT 'escolaridade' AS table_name, 'populacao_id' AS column_name, id AS row_id, populacao_id AS missing_id FROM escolaridade x WHERE populacao_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM populacao y WHERE y.id = x.populacao_id)
UNION ALL SELECT 'producao' AS table_name, 'biocombustivel' AS column_name, id AS row_id, biocombustivel AS missing_id FROM producao x WHERE biocombustivel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.biocombustivel)
UNION ALL SELECT 'producao' AS table_name, 'carvao' AS column_name, id AS row_id, carvao AS missing_id FROM producao x WHERE carvao IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.carvao)
UNION ALL SELECT 'producao' AS table_name, 'solar' AS column_name, id AS row_id, solar AS missing_id FROM producao x WHERE solar IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.solar)
UNION ALL SELECT 'producao' AS table_name, 'eolica' AS column_name, id AS row_id, eolica AS missing_id FROM producao x WHERE eolica IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.eolica)
UNION ALL SELECT 'producao' AS table_name, 'gas' AS column_name, id AS row_id, gas AS missing_id FROM producao x WHERE gas IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.gas)
UNION ALL SELECT 'producao' AS table_name, 'combustivel_fossil' AS column_name, id AS row_id, combustivel_fossil AS missing_id FROM producao x WHERE combustivel_fossil IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.combustivel_fossil)
UNION ALL SELECT 'producao' AS table_name, 'hidro' AS column_name, id AS row_id, hidro AS missing_id FROM producao x WHERE hidro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.hidro)
UNION ALL SELECT 'producao' AS table_name, 'nuclear' AS column_name, id AS row_id, nuclear AS missing_id FROM producao x WHERE nuclear IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fonte y WHERE y.id = x.nuclear)
UNION ALL SELECT 'fonte' AS table_name, 'energia' AS column_name, id AS row_id, energia AS missing_id FROM fonte x WHERE energia IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energia y WHERE y.id = x.energia)
UNION ALL SELECT 'fonte' AS table_name, 'eletricidade' AS column_name, id AS row_id, eletricidade AS missing_id FROM fonte x WHERE eletricidade IS NOT NULL AND NOT EXISTS (SELECT 1 FROM eletricidade y WHERE y.id = x.eletricidade)
