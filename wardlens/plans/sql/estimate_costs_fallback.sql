-- The dashboard's offline estimate per request: own prices, 30/70 live blend, simple age rules.
WITH bodies AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM estimate_requests
), texts AS (
  SELECT request_id, j, trim(coalesce(json_extract_string(j, '$."Age"'), '45')) AS age_text,
    coalesce(json_extract_string(j, '$."Medical Condition"'), 'Diabetes') AS condition
  FROM bodies
), requests AS (
  SELECT request_id, j,
    CASE WHEN j IS NOT NULL AND regexp_full_match(age_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(age_text AS DOUBLE) END AS age,
    CASE condition
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE condition END AS condition_localized,
    CASE condition
      WHEN 'Diabetes' THEN 22000.0 WHEN 'Cancer' THEN 75000.0 WHEN 'Asthma' THEN 9000.0
      WHEN 'Obesity' THEN 17000.0 WHEN 'Arthritis' THEN 25000.0 WHEN 'Hypertension' THEN 15000.0
      ELSE 25000.0 END::DOUBLE AS base
  FROM texts
), snapshot AS (
  SELECT * FROM stats_snapshots WHERE batch_id = (SELECT max(batch_id) FROM stats_snapshots)
), firsts AS (
  SELECT medical_condition, arg_min(coalesce(nullif(avg_actual, 0), avg_predicted), position) AS live
  FROM snapshot WHERE medical_condition IS NOT NULL GROUP BY medical_condition
), valued AS (
  SELECT r.*, CASE WHEN f.live IS NOT NULL THEN 0.3 * base + 0.7 * f.live ELSE base END AS v0
  FROM requests r LEFT JOIN firsts f ON r.condition_localized = f.medical_condition
)
SELECT
  request_id,
  CASE WHEN j IS NOT NULL THEN CAST(floor(
    CASE WHEN age < 12 THEN v0 * 0.6 WHEN age > 75 THEN v0 * 1.15 ELSE v0 END + 0.5) AS BIGINT) END AS predicted_billing
FROM valued
