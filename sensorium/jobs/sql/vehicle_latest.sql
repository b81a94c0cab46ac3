SELECT vehicle_id, route_id, vehicle_type, latitude, longitude, "timestamp"
FROM vehicle_positions
WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id
  ORDER BY "timestamp" DESC, latitude DESC, longitude DESC, route_id DESC, vehicle_type DESC) = 1
