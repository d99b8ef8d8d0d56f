-- The top conditions folded into aligned arrays in report order.
WITH grouped AS (
  SELECT medical_condition AS disease_name, count(*) AS patient_count, avg(billing_amount) AS mean_bill
  FROM admissions GROUP BY medical_condition
), report AS (
  SELECT
    disease_name,
    patient_count,
    CAST(round(CAST(CAST(mean_bill AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_billing
  FROM grouped
  ORDER BY patient_count DESC, disease_name ASC NULLS LAST
  LIMIT 10
)
SELECT
  coalesce(list(disease_name ORDER BY patient_count DESC, disease_name ASC NULLS LAST), []) AS labels,
  coalesce(list(patient_count ORDER BY patient_count DESC, disease_name ASC NULLS LAST), []) AS counts,
  coalesce(list(avg_billing ORDER BY patient_count DESC, disease_name ASC NULLS LAST), []) AS avg_billing
FROM report
