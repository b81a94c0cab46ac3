SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, route_id, vehicle_type,
  count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles
FROM vehicle_positions WHERE "timestamp" IS NOT NULL
GROUP BY ALL
