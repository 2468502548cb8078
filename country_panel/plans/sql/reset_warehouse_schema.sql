-- Columns of the eight normalized tables, in Spark type names, with zero rows after the reset.
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       0::BIGINT AS rows
FROM information_schema.columns
WHERE table_name IN ('pais', 'populacao', 'media_estudo', 'escolaridade', 'producao', 'fonte', 'energia', 'eletricidade')
