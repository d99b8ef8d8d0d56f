-- Admissions and 2-decimal share per age band, ordered by band text.
WITH banded AS (
  SELECT CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '19-35' WHEN age <= 50 THEN '36-50'
              WHEN age <= 65 THEN '51-65' ELSE '65+' END AS age_group
  FROM admissions
), grouped AS (
  SELECT age_group, count(*) AS patient_count FROM banded GROUP BY age_group
)
SELECT
  age_group,
  patient_count,
  CAST(round(CAST(CAST(CAST(patient_count AS DOUBLE) * 100 / (SELECT count(*) FROM admissions) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS percentage
FROM grouped
ORDER BY age_group
