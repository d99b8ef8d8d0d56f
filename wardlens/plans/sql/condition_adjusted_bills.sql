-- Bills scaled by exact condition: Cancer x 1.8, Asthma x 0.45, others unchanged.
SELECT
  medical_condition,
  billing_amount,
  CASE medical_condition WHEN 'Cancer' THEN billing_amount * 1.8 WHEN 'Asthma' THEN billing_amount * 0.45
       ELSE billing_amount END AS adjusted_billing
FROM admissions
