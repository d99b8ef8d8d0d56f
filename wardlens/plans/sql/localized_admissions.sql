-- Condition and admission type labels translated by exact match; all else unchanged.
SELECT
  name, age, gender, blood_type,
  CASE medical_condition
    WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
    WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
    ELSE medical_condition END AS medical_condition,
  date_of_admission, doctor, hospital, insurance_provider, billing_amount, room_number,
  CASE admission_type WHEN 'Elective' THEN 'Tự nguyện' WHEN 'Emergency' THEN 'Cấp cứu'
       WHEN 'Urgent' THEN 'Khẩn cấp' ELSE admission_type END AS admission_type,
  discharge_date, medication, test_results
FROM admissions
