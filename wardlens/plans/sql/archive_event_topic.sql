-- Events of the topic, one row for each distinct text that is a JSON object.
WITH events AS (
  SELECT DISTINCT value AS j FROM event_messages WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END
)
SELECT
  coalesce(json_extract_string(j, '$."Patient ID"'), json_extract_string(j, '$."Patient_Mask_ID"')) AS patient_id,
  CASE WHEN json_type(j, '$."Age"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Age"') AS INTEGER) END AS age,
  json_extract_string(j, '$."Gender"') AS gender,
  json_extract_string(j, '$."Medical Condition"') AS medical_condition,
  json_extract_string(j, '$."Admission Type"') AS admission_type,
  coalesce(
    CASE WHEN json_type(j, '$."Actual Billing"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(json_extract_string(j, '$."Actual Billing"') AS DOUBLE) END,
    CASE WHEN json_type(j, '$."Billing Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(json_extract_string(j, '$."Billing Amount"') AS DOUBLE) END) AS actual_billing,
  CASE WHEN json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN TRY_CAST(json_extract_string(j, '$."timestamp"') AS DOUBLE) END AS event_seconds
FROM events
