-- Current line per exact country and year: latest delivered, ties to the greater file then line.
WITH g AS (SELECT DISTINCT file_name, line_no, delivered_at, country, year FROM energy_rows WHERE country IS NOT NULL AND year IS NOT NULL)
SELECT country, year, file_name, line_no, delivered_at, count(*) OVER (PARTITION BY country, year) AS revisions
FROM g QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
