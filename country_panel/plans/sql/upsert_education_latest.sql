-- Current line per cohort: latest delivered, ties to the greater file then line.
SELECT country, year, sex, agefrom, ageto, file_name, line_no, yr_sch,
       count(*) OVER (PARTITION BY country, year, sex, agefrom, ageto) AS revisions
FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY country, year, sex, agefrom, ageto ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
