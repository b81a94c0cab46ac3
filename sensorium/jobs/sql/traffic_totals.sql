SELECT route_id, vehicle_type, count(*) AS total_count FROM vehicle_positions GROUP BY ALL
