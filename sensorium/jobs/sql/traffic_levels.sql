WITH reports AS (SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, route_id, vehicle_type, vehicle_id FROM vehicle_positions)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(route_id) = 0 THEN 'route_id' END,
    CASE WHEN grouping(vehicle_type) = 0 THEN 'vehicle_type' END), ''), 'all') AS level,
  day, route_id, vehicle_type, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles
FROM reports GROUP BY CUBE (day, route_id, vehicle_type)
