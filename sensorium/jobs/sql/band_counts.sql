WITH arrivals AS (SELECT DISTINCT * FROM reading_archive),
bands AS (
  SELECT sensor_id, 'temperature' AS metric, CASE WHEN temperature IS NULL THEN NULL WHEN temperature < 75 THEN 'normal' WHEN temperature < 90 THEN 'yellow' WHEN temperature <= 100 THEN 'red' ELSE 'over' END AS band FROM arrivals
  UNION ALL
  SELECT sensor_id, 'humidity' AS metric, CASE WHEN humidity IS NULL THEN NULL WHEN humidity < 75 THEN 'normal' WHEN humidity < 90 THEN 'yellow' WHEN humidity <= 100 THEN 'red' ELSE 'over' END AS band FROM arrivals
)
SELECT sensor_id, metric, band, count(*) AS readings FROM bands WHERE band IS NOT NULL GROUP BY ALL
