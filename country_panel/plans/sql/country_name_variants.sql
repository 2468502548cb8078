-- Spellings that differ only in case, white space or Unicode composition.
WITH lines AS (
  SELECT DISTINCT file_name, line_no, country FROM education_rows WHERE country IS NOT NULL
  UNION ALL
  SELECT DISTINCT file_name, line_no, country FROM energy_rows WHERE country IS NOT NULL
), per_name AS (SELECT country, count(*) AS n FROM lines GROUP BY country),
names AS (
  SELECT country FROM per_name UNION SELECT nome FROM pais WHERE nome IS NOT NULL
), spell AS (
  SELECT s.country, coalesce(p.n, 0) AS n, (s.country IN (SELECT nome FROM pais)) AS reg,
         lower(trim(regexp_replace(nfc_normalize(s.country), '\s+', ' ', 'g'))) AS normalized
  FROM names s LEFT JOIN per_name p ON p.country = s.country
)
SELECT normalized, list_sort(list(country)) AS spellings, sum(n)::BIGINT AS lines, count(*) FILTER (WHERE reg) AS registered
FROM spell GROUP BY normalized HAVING count(*) >= 2
