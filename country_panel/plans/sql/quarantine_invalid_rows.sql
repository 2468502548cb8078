-- Lines a load rejects, with the first missing required field.
SELECT DISTINCT 'education' AS dataset, file_name, line_no,
       CASE WHEN country IS NULL THEN 'missing_country' WHEN year IS NULL THEN 'missing_year' ELSE 'missing_pop' END AS reason
FROM education_rows WHERE country IS NULL OR year IS NULL OR pop IS NULL
UNION ALL
SELECT DISTINCT 'energy', file_name, line_no, 'missing_country' FROM energy_rows WHERE country IS NULL
