-- Stored head counts per exact country, year, sex and age band.
WITH e AS (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL)
SELECT country, year, sex,
       CASE WHEN agefrom IS NULL OR ageto IS NULL THEN NULL ELSE agefrom::VARCHAR || '_' || ageto::VARCHAR END AS age_band,
       sum(trunc(pop)::BIGINT * 1000)::BIGINT AS population, count(*) AS lines
FROM e GROUP BY ALL
