-- Sorted vocabulary with codes of the narrow model's three categories over all admissions.
WITH stacked AS (
  SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS label FROM admissions
  UNION ALL
  SELECT 'medical_condition' AS column_name, CAST(medical_condition AS VARCHAR) AS label FROM admissions
  UNION ALL
  SELECT 'admission_type' AS column_name, CAST(admission_type AS VARCHAR) AS label FROM admissions
), counted AS (
  SELECT column_name, label, count(*) AS rows FROM stacked WHERE label IS NOT NULL GROUP BY column_name, label
), coded AS (
  SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label ASC) - 1 AS INTEGER) AS code, rows
  FROM counted
)
SELECT column_name, label, code FROM coded
