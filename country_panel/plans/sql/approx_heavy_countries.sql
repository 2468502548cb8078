-- Countries holding at least 1% of accepted education lines, with their exact share.
WITH c AS (SELECT country, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (wbcode) FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL) GROUP BY country)
SELECT country, n / (SELECT sum(n) FROM c) AS share_estimate FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01
