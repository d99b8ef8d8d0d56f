-- Rule-based estimate per request against the newest snapshot.
WITH bodies AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM estimate_requests
), texts AS (
  SELECT request_id, j, trim(coalesce(json_extract_string(j, '$."Age"'), '45')) AS age_text,
    coalesce(json_extract_string(j, '$."Gender"'), 'Male') AS gender,
    coalesce(json_extract_string(j, '$."Medical Condition"'), 'Diabetes') AS condition
  FROM bodies
), requests AS (
  SELECT request_id, gender, condition,
    CASE WHEN j IS NOT NULL AND regexp_full_match(age_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(age_text AS DOUBLE) END AS age,
    CASE condition
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE condition END AS condition_localized,
    CASE condition
      WHEN 'Diabetes' THEN 21000.0 WHEN 'Cancer' THEN 72000.0 WHEN 'Asthma' THEN 8500.0
      WHEN 'Obesity' THEN 16500.0 WHEN 'Arthritis' THEN 24000.0 WHEN 'Hypertension' THEN 14000.0
      ELSE 25000.0 END::DOUBLE AS base
  FROM texts
), snapshot AS (
  SELECT * FROM stats_snapshots WHERE batch_id = (SELECT max(batch_id) FROM stats_snapshots)
), firsts AS (
  SELECT medical_condition, arg_min(coalesce(nullif(avg_actual, 0), avg_predicted), position) AS live
  FROM snapshot WHERE medical_condition IS NOT NULL GROUP BY medical_condition
), valued AS (
  SELECT r.*,
    CASE WHEN f.live IS NOT NULL THEN 0.95 * base + 0.05 * f.live ELSE base END AS v0
  FROM requests r LEFT JOIN firsts f ON r.condition_localized = f.medical_condition
), aged AS (
  SELECT *,
    CASE WHEN age < 12 THEN v0 * 0.55 WHEN age > 65 THEN v0 * (1 + 0.015 * (age - 65)) ELSE v0 END AS v1
  FROM valued
), finished AS (
  SELECT *, CASE WHEN gender = 'Female' THEN v1 * 0.96 ELSE v1 END AS v2 FROM aged
)
SELECT
  request_id,
  CASE WHEN age IS NOT NULL THEN 'success' ELSE 'error' END AS status,
  CASE WHEN age IS NOT NULL THEN CAST(round(CAST(CAST(greatest(0.0, v2) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS predicted_billing,
  CASE WHEN age IS NOT NULL THEN 'USD' END AS currency,
  CASE WHEN age IS NOT NULL THEN condition_localized END AS condition_localized,
  CASE WHEN age IS NOT NULL THEN CASE WHEN age < 12 OR age > 75 THEN 'applied' ELSE 'none' END END AS age_bias,
  CASE WHEN age IS NOT NULL THEN CASE WHEN (SELECT count(*) FROM snapshot) > 0 THEN 'active' ELSE 'inactive' END END AS live_sync
FROM finished
