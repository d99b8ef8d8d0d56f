-- Top conditions over condition labels translated by exact match before grouping.
WITH translated AS (
  SELECT
    CASE medical_condition
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE medical_condition END AS label,
    billing_amount
  FROM admissions
), grouped AS (
  SELECT label AS disease_name, count(*) AS patient_count, avg(billing_amount) AS mean_bill
  FROM translated GROUP BY label
)
SELECT
  disease_name,
  patient_count,
  CAST(round(CAST(CAST(mean_bill AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_billing,
  CAST(round(CAST(CAST(CAST(patient_count AS DOUBLE) * 100 / (SELECT count(*) FROM admissions) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS percentage
FROM grouped
ORDER BY patient_count DESC, disease_name ASC NULLS LAST
LIMIT 10
