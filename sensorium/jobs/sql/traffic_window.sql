SELECT timezone('UTC', make_timestamp(w)) AS window_start, timezone('UTC', make_timestamp(w + 30000000)) AS window_end,
  route_id, vehicle_type, count(*) AS total_count
FROM (
  SELECT route_id, vehicle_type, (epoch_us("timestamp") // 10000000) * 10000000 - r.k * 10000000 AS w
  FROM vehicle_positions CROSS JOIN range(0, 3) AS r(k)
  WHERE "timestamp" IS NOT NULL
)
GROUP BY ALL
