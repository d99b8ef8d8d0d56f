-- Stay length in days between valid YYYY-MM-DD calendar dates; NULL otherwise.
SELECT
  date_of_admission,
  discharge_date,
  CAST((CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(discharge_date AS DATE) END)
     - (CASE WHEN regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_admission AS DATE) END)
     AS INTEGER) AS length_of_stay
FROM admissions
