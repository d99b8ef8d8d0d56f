-- Each request's translated condition and the live mean of the first matching newest-snapshot row.
WITH bodies AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM estimate_requests
), requests AS (
  SELECT request_id,
    CASE WHEN j IS NOT NULL THEN coalesce(json_extract_string(j, '$."Medical Condition"'), 'Diabetes') END AS condition
  FROM bodies
), localized AS (
  SELECT request_id,
    CASE condition
      WHEN 'Diabetes' THEN 'Tiểu đường' WHEN 'Cancer' THEN 'Ung thư' WHEN 'Asthma' THEN 'Hen suyễn'
      WHEN 'Obesity' THEN 'Béo phì' WHEN 'Arthritis' THEN 'Viêm khớp' WHEN 'Hypertension' THEN 'Cao huyết áp'
      ELSE condition END AS condition_localized
  FROM requests
), snapshot AS (
  SELECT * FROM stats_snapshots WHERE batch_id = (SELECT max(batch_id) FROM stats_snapshots)
), firsts AS (
  SELECT medical_condition,
         arg_min(coalesce(nullif(avg_actual, 0), avg_predicted), position) AS live_mean
  FROM snapshot WHERE medical_condition IS NOT NULL
  GROUP BY medical_condition
)
SELECT l.request_id, l.condition_localized, f.live_mean
FROM localized l LEFT JOIN firsts f ON l.condition_localized = f.medical_condition
