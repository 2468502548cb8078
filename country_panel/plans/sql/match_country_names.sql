-- For names found only in the education data, the three names of the energy data that share most pieces.
WITH ours AS (
  SELECT DISTINCT lower(trim(regexp_replace(nfc_normalize(country), '\s+', ' ', 'g'))) AS name FROM education_rows WHERE country IS NOT NULL
), theirs AS (
  SELECT DISTINCT lower(trim(regexp_replace(nfc_normalize(country), '\s+', ' ', 'g'))) AS name FROM energy_rows WHERE country IS NOT NULL
), words AS (
  SELECT 'a' AS side, name, ' ' || unnest(regexp_extract_all(name, '[\p{L}\p{M}\p{Nd}]+')) || ' ' AS word FROM ours WHERE name NOT IN (FROM theirs)
  UNION ALL
  SELECT 'b', name, ' ' || unnest(regexp_extract_all(name, '[\p{L}\p{M}\p{Nd}]+')) || ' ' FROM theirs WHERE name NOT IN (FROM ours)
), pieces AS (
  SELECT DISTINCT side, name, substring(word, i::INT, 3) AS piece FROM (SELECT *, unnest(range(1, length(word) - 1)) AS i FROM words)
), sizes AS (SELECT side, name, count(*) AS n FROM pieces GROUP BY ALL),
shared AS (
  SELECT a.name AS a, b.name AS b, count(*) AS n FROM pieces a JOIN pieces b USING (piece) WHERE a.side = 'a' AND b.side = 'b' GROUP BY ALL
), scored AS (
  SELECT s.a, s.b, s.n / (x.n + y.n - s.n) AS similarity
  FROM shared s JOIN sizes x ON x.side = 'a' AND x.name = s.a JOIN sizes y ON y.side = 'b' AND y.name = s.b
)
SELECT a AS education_name, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INT AS rank, b AS energy_name, similarity
FROM scored QUALIFY rank <= 3
