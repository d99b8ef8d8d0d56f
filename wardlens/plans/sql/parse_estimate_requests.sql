-- Typed request fields with defaults Age 45, Male, Diabetes; non-objects give NULL fields.
WITH bodies AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM estimate_requests
), texts AS (
  SELECT request_id, j, trim(coalesce(json_extract_string(j, '$."Age"'), '45')) AS age_text FROM bodies
), typed AS (
  SELECT request_id, j,
    CASE WHEN j IS NOT NULL AND regexp_full_match(age_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(age_text AS DOUBLE) END AS age
  FROM texts
)
SELECT
  request_id,
  age,
  age IS NOT NULL AS age_valid,
  CASE WHEN j IS NOT NULL THEN coalesce(json_extract_string(j, '$."Gender"'), 'Male') END AS gender,
  CASE WHEN j IS NOT NULL THEN coalesce(json_extract_string(j, '$."Medical Condition"'), 'Diabetes') END AS medical_condition,
  json_extract_string(j, '$."Admission Type"') AS admission_type
FROM typed
