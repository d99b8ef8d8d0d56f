-- Bill min, max, 2-decimal mean and exact lower median per admission type and per insurer.
WITH stacked AS (
  SELECT 'BY_ADMISSION' AS section, admission_type AS category, billing_amount FROM admissions
  UNION ALL
  SELECT 'BY_INSURANCE' AS section, insurance_provider AS category, billing_amount FROM admissions
)
SELECT
  section,
  category,
  min(billing_amount) AS min,
  max(billing_amount) AS max,
  CAST(round(CAST(CAST(avg(billing_amount) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg,
  quantile_disc(billing_amount, 0.5) AS median
FROM stacked
GROUP BY section, category
