WITH pairs AS (
  SELECT p.rowid_ AS report, vehicle_id, "timestamp", p.latitude, p.longitude, s.poi_id,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.latitude - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - p.longitude) / 2), 2)))) AS distance_km
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM vehicle_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL) p, poi_sites s
)
SELECT vehicle_id, "timestamp", latitude, longitude, rank::INT AS rank, poi_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY report ORDER BY distance_km, poi_id) AS rank FROM pairs) WHERE rank <= 3
