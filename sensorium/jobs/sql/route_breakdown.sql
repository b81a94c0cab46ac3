SELECT vehicle_type, count(*) AS total_count FROM vehicle_positions WHERE route_id = 'Route-37' GROUP BY ALL
