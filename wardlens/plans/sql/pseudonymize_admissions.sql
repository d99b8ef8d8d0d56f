-- SHA-256 of the name in place of name, doctor and room number.
SELECT
  sha256(name) AS patient_hash,
  age, gender, blood_type, medical_condition, date_of_admission, hospital, insurance_provider,
  billing_amount, admission_type, discharge_date, medication, test_results
FROM admissions
