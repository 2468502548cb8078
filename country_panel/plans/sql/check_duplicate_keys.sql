-- Key values occurring twice or more where the schema requires uniqueness.
SELECT 'pais' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM pais WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'populacao' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM populacao WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'media_estudo' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM media_estudo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'escolaridade' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM escolaridade WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'producao' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM producao WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'fonte' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM fonte WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'energia' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM energia WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'eletricidade' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value, count(*) AS occurrences FROM eletricidade WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'pais', 'nome', nome, count(*) FROM pais WHERE nome IS NOT NULL GROUP BY nome HAVING count(*) > 1
