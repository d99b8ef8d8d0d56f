-- The newest snapshot aligned to the dashboard's six labels, values rounded to whole units.
WITH slots(slot, label) AS (
  VALUES (1, 'Tiểu đường'), (2, 'Ung thư'), (3, 'Hen suyễn'), (4, 'Béo phì'), (5, 'Viêm khớp'), (6, 'Cao huyết áp')
), snapshot AS (
  SELECT * FROM stats_snapshots WHERE batch_id = (SELECT max(batch_id) FROM stats_snapshots)
), firsts AS (
  SELECT medical_condition, arg_min_null(avg_actual, position) AS a, arg_min_null(avg_predicted, position) AS p
  FROM snapshot GROUP BY medical_condition
)
SELECT
  s.slot::INTEGER AS slot,
  s.label,
  coalesce(CAST(floor(f.a + 0.5) AS BIGINT), 0) AS actual,
  coalesce(CAST(floor(f.p + 0.5) AS BIGINT), 0) AS predicted
FROM slots s LEFT JOIN firsts f ON s.label = f.medical_condition
ORDER BY s.slot
