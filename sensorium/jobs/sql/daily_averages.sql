SELECT sensor_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS readings,
  avg(temperature) AS temperature_avg, min(temperature) AS temperature_min, max(temperature) AS temperature_max,
  avg(humidity) AS humidity_avg, min(humidity) AS humidity_min, max(humidity) AS humidity_max
FROM (SELECT DISTINCT * FROM reading_archive)
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
