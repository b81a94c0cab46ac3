WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT sensor_id, timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute, count(*) AS readings,
  arg_max_null(temperature, struct_pack(ts := "timestamp", id := id)) AS temperature_last,
  arg_max_null(humidity, struct_pack(ts := "timestamp", id := id)) AS humidity_last,
  max(temperature) AS temperature_max, max(humidity) AS humidity_max
FROM current WHERE "timestamp" IS NOT NULL
GROUP BY ALL
