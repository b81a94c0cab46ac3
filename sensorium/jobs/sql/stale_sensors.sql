WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
seen AS (
  SELECT sensor_id, max("timestamp") FILTER (WHERE "timestamp" <= TIMESTAMPTZ '2026-06-15 12:00:00+00') AS last_seen
  FROM current WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
SELECT sensor_id, last_seen,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-15 12:00:00+00') - epoch_us(last_seen)) / 1000000.0) AS BIGINT) AS silent_seconds
FROM seen
WHERE last_seen IS NULL OR epoch_us(TIMESTAMPTZ '2026-06-15 12:00:00+00') - epoch_us(last_seen) > 3600000000
