-- Every row of the publication with the largest batch id.
SELECT batch_id, position, medical_condition, avg_actual, avg_predicted, count
FROM stats_snapshots
WHERE batch_id = (SELECT max(batch_id) FROM stats_snapshots)
