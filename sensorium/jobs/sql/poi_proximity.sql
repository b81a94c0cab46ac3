SELECT poi_id, vehicle_id, route_id, vehicle_type, "timestamp", distance_km FROM (
  SELECT s.poi_id, p.vehicle_id, p.route_id, p.vehicle_type, p."timestamp", 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(p.latitude) - radians(s.latitude)) / 2), 2) + cos(radians(s.latitude)) * cos(radians(p.latitude)) * pow(sin((radians(p.longitude) - radians(s.longitude)) / 2), 2)))) AS distance_km, s.radius_km
  FROM vehicle_positions AS p CROSS JOIN poi_sites AS s
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND s.radius_km IS NOT NULL
    AND p."timestamp" > TIMESTAMPTZ '2026-06-15 11:58:00+00' AND p."timestamp" <= TIMESTAMPTZ '2026-06-15 12:00:00+00'
)
WHERE distance_km <= radius_km
