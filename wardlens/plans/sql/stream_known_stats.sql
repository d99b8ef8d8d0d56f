-- Final running statistics of the six known conditions with defaults for missing fields.
WITH records AS (
  SELECT value AS j FROM event_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), parsed AS (
  SELECT
    CASE coalesce(json_extract_string(j, '$."Medical Condition"'), 'Diabetes')
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE coalesce(json_extract_string(j, '$."Medical Condition"'), 'Diabetes') END AS medical_condition,
    trim(coalesce(json_extract_string(j, '$."Actual Billing"'), json_extract_string(j, '$."Billing Amount"'))) AS bill_text
  FROM records
), billed AS (
  SELECT medical_condition,
    coalesce(CASE WHEN regexp_full_match(bill_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(bill_text AS DOUBLE) END, 0.0) AS bill
  FROM parsed
  WHERE medical_condition IN ('Tiểu đường', 'Ung thư', 'Hen suyễn', 'Béo phì', 'Viêm khớp', 'Cao huyết áp')
)
SELECT
  medical_condition,
  CAST(round(CAST(CAST(avg(bill) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_actual,
  CASE medical_condition
    WHEN 'Tiểu đường' THEN 21450.0 WHEN 'Ung thư' THEN 71840.0 WHEN 'Hen suyễn' THEN 8620.0
    WHEN 'Béo phì' THEN 18320.0 WHEN 'Viêm khớp' THEN 14610.0 WHEN 'Cao huyết áp' THEN 11980.0 END::DOUBLE AS avg_predicted,
  count(*) AS count
FROM billed
GROUP BY medical_condition
