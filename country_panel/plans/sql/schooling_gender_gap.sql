-- Gap in mean schooling between women and men over the age bands that have both.
WITH lines AS (
  SELECT DISTINCT file_name, line_no, country, year, upper(sex) AS sex, agefrom, ageto, yr_sch FROM education_rows
  WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL AND agefrom IS NOT NULL AND ageto IS NOT NULL
), bands AS (
  SELECT country, year, avg(yr_sch) FILTER (WHERE sex = 'F') AS women, avg(yr_sch) FILTER (WHERE sex = 'M') AS men
  FROM lines GROUP BY country, year, agefrom, ageto
)
SELECT country, year, count(*) AS bands, avg(women) AS years_women, avg(men) AS years_men, avg(women) - avg(men) AS gap
FROM bands WHERE women IS NOT NULL AND men IS NOT NULL GROUP BY country, year
