-- Admissions with uniform labels and real dates, each record once.
WITH trimmed AS (
  SELECT * REPLACE (
    nullif(trim(name, chr(32) || chr(9) || chr(10) || chr(13)), '') AS name,
    nullif(trim(gender, chr(32) || chr(9) || chr(10) || chr(13)), '') AS gender,
    nullif(trim(blood_type, chr(32) || chr(9) || chr(10) || chr(13)), '') AS blood_type,
    nullif(trim(medical_condition, chr(32) || chr(9) || chr(10) || chr(13)), '') AS medical_condition,
    nullif(trim(date_of_admission, chr(32) || chr(9) || chr(10) || chr(13)), '') AS date_of_admission,
    nullif(trim(doctor, chr(32) || chr(9) || chr(10) || chr(13)), '') AS doctor,
    nullif(trim(hospital, chr(32) || chr(9) || chr(10) || chr(13)), '') AS hospital,
    nullif(trim(insurance_provider, chr(32) || chr(9) || chr(10) || chr(13)), '') AS insurance_provider,
    nullif(trim(admission_type, chr(32) || chr(9) || chr(10) || chr(13)), '') AS admission_type,
    nullif(trim(discharge_date, chr(32) || chr(9) || chr(10) || chr(13)), '') AS discharge_date,
    nullif(trim(medication, chr(32) || chr(9) || chr(10) || chr(13)), '') AS medication,
    nullif(trim(test_results, chr(32) || chr(9) || chr(10) || chr(13)), '') AS test_results)
  FROM admissions
), cleaned AS (
  SELECT DISTINCT name, age, gender, blood_type, medical_condition, admitted AS date_of_admission, doctor, hospital,
    insurance_provider, billing_amount, room_number, admission_type, discharged AS discharge_date, medication, test_results,
    (discharged - admitted)::INT AS length_of_stay
  FROM (
    SELECT * REPLACE (
        coalesce(map {'male': 'Male', 'female': 'Female'}[lower(gender)], gender) AS gender,
        coalesce(map {'elective': 'Elective', 'emergency': 'Emergency', 'urgent': 'Urgent'}[lower(admission_type)], admission_type) AS admission_type,
        coalesce(map {'diabetes': 'Diabetes', 'cancer': 'Cancer', 'asthma': 'Asthma', 'obesity': 'Obesity', 'arthritis': 'Arthritis',
          'hypertension': 'Hypertension', 'tiểu đường': 'Diabetes', 'ung thư': 'Cancer', 'hen suyễn': 'Asthma', 'béo phì': 'Obesity',
          'viêm khớp': 'Arthritis', 'cao huyết áp': 'Hypertension'}[lower(medical_condition)], medical_condition) AS medical_condition),
      coalesce(CASE WHEN regexp_full_match(date_of_admission, '\d{4}-\d\d-\d\d') THEN try_strptime(date_of_admission, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(date_of_admission, '\d\d/\d\d/\d{4}') THEN try_strptime(date_of_admission, '%d/%m/%Y') END)::DATE AS admitted,
      coalesce(CASE WHEN regexp_full_match(discharge_date, '\d{4}-\d\d-\d\d') THEN try_strptime(discharge_date, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(discharge_date, '\d\d/\d\d/\d{4}') THEN try_strptime(discharge_date, '%d/%m/%Y') END)::DATE AS discharged
    FROM trimmed
  )
)
FROM cleaned
