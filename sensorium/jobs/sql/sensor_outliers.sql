WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
series AS (
  SELECT sensor_id, 'temperature' AS metric, id, "timestamp", temperature AS value FROM current
  UNION ALL SELECT sensor_id, 'humidity', id, "timestamp", humidity FROM current
),
usual AS (
  SELECT sensor_id, metric, avg(value) AS mean, stddev_samp(value) AS deviation
  FROM series GROUP BY sensor_id, metric HAVING min(value) < max(value)
)
SELECT sensor_id, metric, id, "timestamp", value, mean, deviation
FROM series JOIN usual USING (sensor_id, metric) WHERE abs(value - mean) > 3 * deviation
