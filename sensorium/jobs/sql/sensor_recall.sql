WITH arrivals AS (SELECT DISTINCT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day FROM reading_archive),
faulty AS (SELECT sensor_id AS faulty FROM arrivals WHERE sensor_id IS NOT NULL GROUP BY sensor_id ORDER BY count(*) DESC, sensor_id LIMIT 1)
SELECT day, count(*) FILTER (sensor_id = faulty) AS removed, count(*) FILTER (sensor_id IS DISTINCT FROM faulty) AS readings,
  avg(temperature) AS temperature_before, avg(humidity) AS humidity_before,
  avg(temperature) FILTER (sensor_id IS DISTINCT FROM faulty) AS temperature_after, avg(humidity) FILTER (sensor_id IS DISTINCT FROM faulty) AS humidity_after
FROM arrivals, faulty GROUP BY day HAVING count(*) FILTER (sensor_id = faulty) > 0
