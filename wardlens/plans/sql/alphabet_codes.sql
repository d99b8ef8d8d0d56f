-- Alphabetical codes of the cleaned rows' five categories, plus the NULL code.
WITH stays AS (
  SELECT
    age, gender, blood_type, medical_condition, hospital, insurance_provider, billing_amount, room_number,
    admission_type, medication, test_results,
    CAST((CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(discharge_date AS DATE) END)
       - (CASE WHEN regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_admission AS DATE) END)
       AS INTEGER) AS length_of_stay
  FROM admissions
), clean AS (
  SELECT * FROM stays
  WHERE age IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL AND medical_condition IS NOT NULL
  AND hospital IS NOT NULL AND insurance_provider IS NOT NULL AND billing_amount IS NOT NULL
  AND room_number IS NOT NULL AND admission_type IS NOT NULL AND medication IS NOT NULL
  AND test_results IS NOT NULL AND length_of_stay IS NOT NULL
), stacked AS (
  SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS label FROM clean
  UNION ALL
  SELECT 'blood_type' AS column_name, CAST(blood_type AS VARCHAR) AS label FROM clean
  UNION ALL
  SELECT 'medical_condition' AS column_name, CAST(medical_condition AS VARCHAR) AS label FROM clean
  UNION ALL
  SELECT 'insurance_provider' AS column_name, CAST(insurance_provider AS VARCHAR) AS label FROM clean
  UNION ALL
  SELECT 'admission_type' AS column_name, CAST(admission_type AS VARCHAR) AS label FROM clean
), counted AS (
  SELECT column_name, label, count(*) AS rows FROM stacked WHERE label IS NOT NULL GROUP BY column_name, label
), coded AS (
  SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label ASC) - 1 AS INTEGER) AS code, rows
  FROM counted
)
SELECT column_name, label, code FROM coded
UNION ALL
SELECT n.column_name, CAST(NULL AS VARCHAR) AS label, CAST(coalesce(k.distinct_values, 0) AS INTEGER) AS code
FROM (SELECT 'gender' AS column_name UNION ALL SELECT 'blood_type' AS column_name UNION ALL SELECT 'medical_condition' AS column_name UNION ALL SELECT 'insurance_provider' AS column_name UNION ALL SELECT 'admission_type' AS column_name) n
LEFT JOIN (SELECT column_name, count(*) AS distinct_values FROM counted GROUP BY column_name) k ON n.column_name = k.column_name
