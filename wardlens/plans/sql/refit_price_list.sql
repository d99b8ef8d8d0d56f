-- Base prices fitted to past bills, beside the present ones.
WITH prices(medical_condition, price) AS (
  VALUES ('Diabetes', 21000.0), ('Cancer', 72000.0), ('Asthma', 8500.0), ('Obesity', 16500.0), ('Arthritis', 24000.0), ('Hypertension', 14000.0)
), known AS (
  SELECT medical_condition, price::DOUBLE AS price, billing_amount AS bill,
    (CASE WHEN age < 12 THEN 0.55 WHEN age > 65 THEN 1 + 0.015 * (age - 65) ELSE 1 END
      * CASE WHEN gender = 'Female' THEN 0.96 ELSE 1 END)::DOUBLE AS factor
  FROM admissions JOIN prices USING (medical_condition) WHERE age IS NOT NULL AND isfinite(billing_amount)
), fitted AS (
  SELECT medical_condition, greatest(0, sum(factor * bill) / sum(factor * factor)) AS fitted_price FROM known GROUP BY ALL
)
SELECT medical_condition, count(*) AS admissions, any_value(price) AS current_price, any_value(fitted_price) AS fitted_price,
  sqrt(avg((price * factor - bill) ** 2)) AS current_rmse, sqrt(avg((fitted_price * factor - bill) ** 2)) AS fitted_rmse
FROM known JOIN fitted USING (medical_condition) GROUP BY medical_condition
