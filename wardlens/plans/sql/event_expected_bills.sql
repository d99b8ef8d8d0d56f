-- Translated condition and expected bill (list price, else 0.98 x actual) of every event.
WITH records AS (
  SELECT msg_partition, msg_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM event_messages
), parsed AS (
  SELECT
    msg_partition,
    msg_offset,
    CASE json_extract_string(j, '$."Medical Condition"')
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE json_extract_string(j, '$."Medical Condition"') END AS medical_condition,
    coalesce(
      CASE WHEN json_type(j, '$."Actual Billing"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN TRY_CAST(json_extract_string(j, '$."Actual Billing"') AS DOUBLE) END,
      CASE WHEN json_type(j, '$."Billing Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN TRY_CAST(json_extract_string(j, '$."Billing Amount"') AS DOUBLE) END) AS actual_billing
  FROM records
)
SELECT
  msg_partition,
  msg_offset,
  medical_condition,
  actual_billing,
  CASE medical_condition
    WHEN 'Tiểu đường' THEN 21450.0 WHEN 'Ung thư' THEN 71840.0 WHEN 'Hen suyễn' THEN 8620.0
    WHEN 'Béo phì' THEN 18320.0 WHEN 'Viêm khớp' THEN 14610.0 WHEN 'Cao huyết áp' THEN 11980.0
    ELSE actual_billing * 0.98 END::DOUBLE AS prediction
FROM parsed
