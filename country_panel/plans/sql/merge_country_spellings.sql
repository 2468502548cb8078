-- Countries left after merging spellings: the one with the most lines stays, with the facts of all.
WITH edu AS (SELECT country, count(*) AS n FROM (SELECT DISTINCT file_name, line_no, country FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country),
     en AS (SELECT country, count(*) AS n FROM (SELECT DISTINCT file_name, line_no, country FROM energy_rows WHERE country IS NOT NULL) GROUP BY country),
     names AS (SELECT coalesce(edu.country, en.country) AS country, coalesce(edu.n, 0) AS edu_n, coalesce(en.n, 0) AS en_n FROM edu FULL JOIN en ON edu.country = en.country)
SELECT first(country ORDER BY edu_n + en_n DESC, country) AS country, list_sort(list(country)) AS spellings,
       sum(edu_n)::BIGINT AS education_rows, (8 * sum(en_n))::BIGINT AS energy_rows
FROM names GROUP BY lower(trim(regexp_replace(nfc_normalize(country), '\s+', ' ', 'g')))
