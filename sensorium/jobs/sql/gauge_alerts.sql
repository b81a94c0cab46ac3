WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
series AS (
  SELECT sensor_id, 'temperature' AS metric, id, "timestamp", temperature AS value FROM current
  UNION ALL SELECT sensor_id, 'humidity', id, "timestamp", humidity FROM current
),
runs AS (
  SELECT *, count(*) FILTER (WHERE value < 90) OVER (PARTITION BY sensor_id, metric ORDER BY "timestamp", id) AS run
  FROM series WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND value IS NOT NULL
)
SELECT sensor_id, metric, arg_min(id, ("timestamp", id)) AS first_id, min("timestamp") AS started, max("timestamp") AS ended,
  count(*) AS readings, max(value) AS peak
FROM runs WHERE value >= 90 GROUP BY sensor_id, metric, run
