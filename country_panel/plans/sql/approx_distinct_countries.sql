-- Distinct exact country names among accepted lines, per dataset (exact count; estimates must match below 16384).
SELECT 'education' AS dataset, count(DISTINCT country)::DOUBLE AS estimate
FROM education_rows WHERE country IS NOT NULL AND year IS NOT NULL AND pop IS NOT NULL
UNION ALL
SELECT 'energy', count(DISTINCT country)::DOUBLE FROM energy_rows WHERE country IS NOT NULL
