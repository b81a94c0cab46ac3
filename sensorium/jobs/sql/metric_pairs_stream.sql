WITH arrivals AS (SELECT DISTINCT * FROM reading_archive WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT t.sensor_id, t.seq AS temperature_seq, t."timestamp" AS temperature_at, t.temperature, h.seq AS humidity_seq, h."timestamp" AS humidity_at, h.humidity
FROM arrivals t LEFT JOIN arrivals h ON h.sensor_id = t.sensor_id AND h.humidity >= 90
  AND h."timestamp" BETWEEN t."timestamp" - INTERVAL 1 HOUR AND t."timestamp" + INTERVAL 1 HOUR
WHERE t.temperature >= 90
