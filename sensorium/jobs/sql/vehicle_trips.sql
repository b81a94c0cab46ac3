WITH reports AS (
  SELECT DISTINCT *, latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) AS located
  FROM vehicle_positions WHERE "timestamp" IS NOT NULL
), starts AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY vehicle_id ORDER BY "timestamp") > INTERVAL 1 HOUR, true) AS begins FROM reports
), trips AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY vehicle_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS trip FROM starts
), steps AS (
  SELECT *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0 FROM trips WHERE located
  WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY "timestamp", latitude, longitude)
), lengths AS (
  SELECT vehicle_id, trip, sum(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2))))) AS km
  FROM steps WHERE lat0 IS NOT NULL GROUP BY vehicle_id, trip
)
SELECT vehicle_id, min("timestamp") AS started, max("timestamp") AS ended, count(*) AS reports, coalesce(any_value(km), 0.0) AS distance_km
FROM trips LEFT JOIN lengths USING (vehicle_id, trip) GROUP BY vehicle_id, trip
