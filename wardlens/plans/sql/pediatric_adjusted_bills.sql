-- Bills reduced by 30% for ages below 12.
SELECT age, billing_amount, CASE WHEN age < 12 THEN billing_amount * 0.7 ELSE billing_amount END AS adjusted_billing
FROM admissions
