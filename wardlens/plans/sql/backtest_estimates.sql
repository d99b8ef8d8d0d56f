-- Error of the service's and the dashboard's estimates over past admissions.
WITH snapshot AS (
  SELECT * FROM stats_snapshots WHERE batch_id = (SELECT max(batch_id) FROM stats_snapshots)
), firsts AS (
  SELECT medical_condition AS label, arg_min(coalesce(nullif(avg_actual, 0), avg_predicted), position) AS live
  FROM snapshot WHERE medical_condition IS NOT NULL GROUP BY medical_condition
), conditions(name, label, service, offline) AS (
  VALUES ('Diabetes', 'Tiểu đường', 21000.0, 22000.0), ('Cancer', 'Ung thư', 72000.0, 75000.0),
    ('Asthma', 'Hen suyễn', 8500.0, 9000.0), ('Obesity', 'Béo phì', 16500.0, 17000.0),
    ('Arthritis', 'Viêm khớp', 24000.0, 25000.0), ('Hypertension', 'Cao huyết áp', 14000.0, 15000.0)
), past AS (
  SELECT age, coalesce(gender, 'Male') AS gender, coalesce(medical_condition, 'Diabetes') AS medical_condition, billing_amount AS bill
  FROM admissions WHERE age IS NOT NULL AND isfinite(billing_amount)
), bases AS (
  SELECT past.*, live, coalesce(service, 25000)::DOUBLE AS service, coalesce(offline, 25000)::DOUBLE AS offline
  FROM past
  LEFT JOIN conditions ON medical_condition = name
  LEFT JOIN firsts ON firsts.label = coalesce(conditions.label, medical_condition)
), estimates AS (
  SELECT 'service' AS rule, medical_condition, bill,
    round(greatest(0, coalesce(0.95::DOUBLE * service + 0.05::DOUBLE * live, service)
      * CASE WHEN age < 12 THEN 0.55::DOUBLE WHEN age > 65 THEN 1 + 0.015::DOUBLE * (age - 65) ELSE 1 END
      * CASE WHEN gender = 'Female' THEN 0.96::DOUBLE ELSE 1 END), 2) AS estimate
  FROM bases
  UNION ALL
  SELECT 'offline', medical_condition, bill,
    floor(coalesce(0.3::DOUBLE * offline + 0.7::DOUBLE * live, offline)
      * CASE WHEN age < 12 THEN 0.6::DOUBLE WHEN age > 75 THEN 1.15::DOUBLE ELSE 1 END + 0.5)
  FROM bases
)
SELECT rule, medical_condition, count(*) AS admissions, avg(bill) AS mean_bill, avg(estimate) AS mean_estimate,
  avg(abs(bill - estimate)) AS mae, sqrt(avg((bill - estimate) * (bill - estimate))) AS rmse
FROM estimates
GROUP BY rule, medical_condition
