-- Ten most common conditions as stored, with 2-decimal mean bill and share of all rows.
WITH grouped AS (
  SELECT medical_condition AS disease_name, count(*) AS patient_count, avg(billing_amount) AS mean_bill
  FROM admissions GROUP BY medical_condition
)
SELECT
  disease_name,
  patient_count,
  CAST(round(CAST(CAST(mean_bill AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_billing,
  CAST(round(CAST(CAST(CAST(patient_count AS DOUBLE) * 100 / (SELECT count(*) FROM admissions) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS percentage
FROM grouped
ORDER BY patient_count DESC, disease_name ASC NULLS LAST
LIMIT 10
