-- Rows, and mean, min, max and exact lower median of the condition-adjusted bill.
WITH adjusted AS (
  SELECT CASE medical_condition WHEN 'Cancer' THEN billing_amount * 1.8 WHEN 'Asthma' THEN billing_amount * 0.45
              ELSE billing_amount END AS bill
  FROM admissions
)
SELECT
  count(*) AS total_patients,
  avg(bill) AS avg,
  min(bill) AS min,
  max(bill) AS max,
  quantile_disc(bill, 0.5) AS median
FROM adjusted
