SELECT vehicle_id, "timestamp", latitude, longitude,
  CAST(floor(latitude * 2000 + 0.5) AS BIGINT) AS lat_cell,
  CAST(floor(longitude * 2000 + 0.5) AS BIGINT) AS lon_cell
FROM vehicle_positions
