-- Mean actual and expected bill and condition count per translated condition over all admissions.
WITH translated AS (
  SELECT
    CASE medical_condition
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE medical_condition END AS medical_condition,
    billing_amount
  FROM admissions
), priced AS (
  SELECT
    medical_condition,
    billing_amount,
    CASE medical_condition
      WHEN 'Tiểu đường' THEN 21450.0 WHEN 'Ung thư' THEN 71840.0 WHEN 'Hen suyễn' THEN 8620.0
      WHEN 'Béo phì' THEN 18320.0 WHEN 'Viêm khớp' THEN 14610.0 WHEN 'Cao huyết áp' THEN 11980.0
      ELSE billing_amount * 0.98 END AS expected
  FROM translated
)
SELECT
  medical_condition,
  avg(billing_amount) AS avg_actual,
  avg(CAST(expected AS DOUBLE)) AS avg_predicted,
  count(medical_condition) AS count
FROM priced
GROUP BY medical_condition
