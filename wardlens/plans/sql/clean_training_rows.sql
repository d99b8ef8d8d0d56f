-- Stay length added, name, doctor and dates dropped, rows with any NULL removed.
WITH stays AS (
  SELECT
    age, gender, blood_type, medical_condition, hospital, insurance_provider, billing_amount, room_number,
    admission_type, medication, test_results,
    CAST((CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(discharge_date AS DATE) END)
       - (CASE WHEN regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_admission AS DATE) END)
       AS INTEGER) AS length_of_stay
  FROM admissions
)
SELECT * FROM stays
WHERE age IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL AND medical_condition IS NOT NULL
  AND hospital IS NOT NULL AND insurance_provider IS NOT NULL AND billing_amount IS NOT NULL
  AND room_number IS NOT NULL AND admission_type IS NOT NULL AND medication IS NOT NULL
  AND test_results IS NOT NULL AND length_of_stay IS NOT NULL
