WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
stamps AS (SELECT DISTINCT sensor_id, "timestamp" FROM current WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL),
pairs AS (
  SELECT sensor_id, lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end
  FROM stamps
)
SELECT sensor_id, gap_start, gap_end,
  CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM pairs
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300000000
