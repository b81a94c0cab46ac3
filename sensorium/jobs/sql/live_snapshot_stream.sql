WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT sensor_id, timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute,
  arg_max(temperature, struct_pack(ts := "timestamp", id := id)) FILTER (WHERE temperature IS NOT NULL) AS temperature,
  arg_max(humidity, struct_pack(ts := "timestamp", id := id)) FILTER (WHERE humidity IS NOT NULL) AS humidity
FROM current
WHERE "timestamp" IS NOT NULL AND epoch_us("timestamp") % 60000000 <> 0
GROUP BY ALL
