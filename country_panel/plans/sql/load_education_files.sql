-- Accepted education lines as cohort facts, numbered in delivery order, with country ids.
WITH lines AS (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL),
dim AS (SELECT id AS country_id, nome AS country FROM pais UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM pais) + row_number() OVER (ORDER BY country), country FROM (SELECT DISTINCT country FROM lines WHERE country NOT IN (SELECT nome FROM pais)))
SELECT l.file_name, l.line_no, row_number() OVER (ORDER BY l.delivered_at, l.file_name, l.line_no) AS row_no,
       d.country_id, l.country, l.year, l.sex,
       CASE WHEN l.agefrom IS NULL OR l.ageto IS NULL THEN NULL ELSE l.agefrom::VARCHAR || '_' || l.ageto::VARCHAR END AS age_band,
       trunc(l.pop)::BIGINT * 1000 AS population,
       l.yr_sch AS years_total, l.yr_sch_pri AS years_primary, l.yr_sch_sec AS years_secondary, l.yr_sch_ter AS years_tertiary,
       l.lu AS pct_none, l.lp AS pct_primary_attained, l.lpc AS pct_primary_complete, l.ls AS pct_secondary_attained,
       l.lsc AS pct_secondary_complete, l.lh AS pct_tertiary_attained, l.lhc AS pct_tertiary_complete
FROM lines l JOIN dim d ON d.country = l.country
