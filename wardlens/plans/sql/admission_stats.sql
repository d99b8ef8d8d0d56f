-- Stays, 1-decimal mean stay length over valid ISO dates, and 2-decimal share per admission type.
WITH stays AS (
  SELECT
    admission_type,
    (CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(discharge_date AS DATE) END)
    - (CASE WHEN regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_admission AS DATE) END)
      AS length_of_stay
  FROM admissions
), grouped AS (
  SELECT admission_type, count(*) AS n, avg(length_of_stay) AS mean_stay FROM stays GROUP BY admission_type
)
SELECT
  admission_type,
  n AS count,
  CAST(round(CAST(CAST(mean_stay AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS avg_length_of_stay,
  CAST(round(CAST(CAST(CAST(n AS DOUBLE) * 100 / (SELECT count(*) FROM admissions) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS percentage
FROM grouped
