-- Hourly delays between sender and broker in microseconds, with exact ranks.
WITH objects AS (
  SELECT epoch_us(broker_time) AS broker, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM event_messages
), delays AS (
  SELECT broker - broker % 3600000000 AS hour, j,
    CASE WHEN json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN broker - CAST(round(CAST(json_extract_string(j, '$."timestamp"') AS DOUBLE) * 1e6) AS BIGINT) END AS delay
  FROM objects
)
SELECT
  make_timestamptz(hour) AS hour,
  count(*) AS records,
  count(*) - count(j) AS undecodable,
  count(delay) AS timed,
  count(*) FILTER (delay < 500000) AS under_half_second,
  quantile_disc(delay, 0.5) AS median_delay,
  quantile_disc(delay, 0.95) AS p95_delay,
  max(delay) AS max_delay
FROM delays
GROUP BY delays.hour
