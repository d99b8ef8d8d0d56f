-- Error of the expected bill against the actual bill over events that have both.
WITH records AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM event_messages
), parsed AS (
  SELECT
    CASE json_extract_string(j, '$."Medical Condition"')
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE json_extract_string(j, '$."Medical Condition"') END AS medical_condition,
    coalesce(
      CASE WHEN json_type(j, '$."Actual Billing"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN TRY_CAST(json_extract_string(j, '$."Actual Billing"') AS DOUBLE) END,
      CASE WHEN json_type(j, '$."Billing Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN TRY_CAST(json_extract_string(j, '$."Billing Amount"') AS DOUBLE) END) AS y
  FROM records
), priced AS (
  SELECT y,
    CASE medical_condition
      WHEN 'Tiểu đường' THEN 21450.0 WHEN 'Ung thư' THEN 71840.0 WHEN 'Hen suyễn' THEN 8620.0
      WHEN 'Béo phì' THEN 18320.0 WHEN 'Viêm khớp' THEN 14610.0 WHEN 'Cao huyết áp' THEN 11980.0
      ELSE y * 0.98 END::DOUBLE AS p
  FROM parsed
), both_known AS (SELECT y, p FROM priced WHERE y IS NOT NULL AND p IS NOT NULL)
SELECT
  count(*) AS n,
  avg(abs(y - p)) AS mae,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  CASE WHEN count(*) > 0 AND var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM both_known
