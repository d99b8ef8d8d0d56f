-- Value shares of four model inputs in the history and in live events.
WITH live AS (
  SELECT
    CASE WHEN json_type(value, '$."Age"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$."Age"') AS INTEGER) END AS age,
    json_extract_string(value, '$."Gender"') AS gender,
    json_extract_string(value, '$."Medical Condition"') AS medical_condition,
    json_extract_string(value, '$."Admission Type"') AS admission_type
  FROM (SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS value FROM event_messages)
  WHERE value IS NOT NULL
), both_sides AS (
  SELECT 1 AS history, 0 AS live, age, gender, medical_condition, admission_type FROM admissions
  UNION ALL
  SELECT 0, 1, age, gender, medical_condition, admission_type FROM live
), stacked AS (
  SELECT 'age_group' AS feature, history, live,
    CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '19-35' WHEN age <= 50 THEN '36-50' WHEN age <= 65 THEN '51-65'
         WHEN age > 65 THEN '65+' END AS value
  FROM both_sides
  UNION ALL SELECT 'gender', history, live, gender FROM both_sides
  UNION ALL SELECT 'medical_condition', history, live, medical_condition FROM both_sides
  UNION ALL SELECT 'admission_type', history, live, admission_type FROM both_sides
), counts AS (
  SELECT feature, value, CAST(sum(history) AS BIGINT) AS history_rows, CAST(sum(live) AS BIGINT) AS live_rows
  FROM stacked GROUP BY feature, value
), shares AS (
  SELECT *, history_rows / nullif(sum(history_rows) OVER f, 0) AS history_share, live_rows / nullif(sum(live_rows) OVER f, 0) AS live_share
  FROM counts WINDOW f AS (PARTITION BY feature)
)
SELECT *, sum(abs(live_share - history_share)) OVER (PARTITION BY feature) / 2 AS distance
FROM shares
