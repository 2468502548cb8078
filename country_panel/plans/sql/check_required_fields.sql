-- Every NULL in a column the normalized schema declares required.
SELECT 'pais' AS table_name, 'id' AS column_name, id AS row_id FROM pais WHERE id IS NULL
UNION ALL SELECT 'populacao' AS table_name, 'id' AS column_name, id AS row_id FROM populacao WHERE id IS NULL
UNION ALL SELECT 'populacao' AS table_name, 'ano' AS column_name, id AS row_id FROM populacao WHERE ano IS NULL
UNION ALL SELECT 'populacao' AS table_name, 'pais_id' AS column_name, id AS row_id FROM populacao WHERE pais_id IS NULL
UNION ALL SELECT 'media_estudo' AS table_name, 'id' AS column_name, id AS row_id FROM media_estudo WHERE id IS NULL
UNION ALL SELECT 'media_estudo' AS table_name, 'populacao_id' AS column_name, id AS row_id FROM media_estudo WHERE populacao_id IS NULL
UNION ALL SELECT 'escolaridade' AS table_name, 'id' AS column_name, id AS row_id FROM escolaridade WHERE id IS NULL
UNION ALL SELECT 'escolaridade' AS table_name, 'populacao_id' AS column_name, id AS row_id FROM escolaridade WHERE populacao_id IS NULL
UNION ALL SELECT 'producao' AS table_name, 'id' AS column_name, id AS row_id FROM producao WHERE id IS NULL
UNION ALL SELECT 'producao' AS table_name, 'pais_id' AS column_name, id AS row_id FROM producao WHERE pais_id IS NULL
UNION ALL SELECT 'fonte' AS table_name, 'id' AS column_name, id AS row_id FROM fonte WHERE id IS NULL
UNION ALL SELECT 'energia' AS table_name, 'id' AS column_name, id AS row_id FROM energia WHERE id IS NULL
UNION ALL SELECT 'eletricidade' AS table_name, 'id' AS column_name, id AS row_id FROM eletricidade WHERE id IS NULL
