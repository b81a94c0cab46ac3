SELECT CAST(floor(latitude * 2000 + 0.5) AS BIGINT) AS lat_cell,
  CAST(floor(longitude * 2000 + 0.5) AS BIGINT) AS lon_cell,
  CAST(floor(latitude * 2000 + 0.5) AS BIGINT) / 2000.0 AS latitude,
  CAST(floor(longitude * 2000 + 0.5) AS BIGINT) / 2000.0 AS longitude,
  count(*) AS total_count
FROM vehicle_positions
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND "timestamp" > TIMESTAMPTZ '2026-06-15 11:58:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-06-15 12:00:00+00'
GROUP BY 1, 2, 3, 4
