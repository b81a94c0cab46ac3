WITH arrivals AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day, ingested_at < TIMESTAMPTZ '2026-06-15 12:00:00+00' AS old
  FROM (SELECT DISTINCT * FROM reading_archive) WHERE "timestamp" IS NOT NULL
)
SELECT sensor_id, day, count(*) FILTER (WHERE old) AS readings_before,
  avg(temperature) FILTER (WHERE old) AS temperature_before, avg(humidity) FILTER (WHERE old) AS humidity_before,
  count(*) AS readings, avg(temperature) AS temperature_avg, avg(humidity) AS humidity_avg
FROM arrivals GROUP BY sensor_id, day HAVING count(*) FILTER (WHERE NOT old) > 0
