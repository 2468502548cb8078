-- Existing dimension plus unseen exact names numbered after the largest id in code-point order.
WITH incoming AS (
  SELECT country AS nome FROM education_rows WHERE country IS NOT NULL
  UNION SELECT country FROM energy_rows WHERE country IS NOT NULL
), fresh AS (SELECT nome FROM incoming WHERE nome NOT IN (SELECT nome FROM pais))
SELECT id, nome, false AS is_new FROM pais
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM pais) + row_number() OVER (ORDER BY nome COLLATE "binary"), nome, true FROM fresh
