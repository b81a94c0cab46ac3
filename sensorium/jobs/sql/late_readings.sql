SELECT sensor_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE epoch_us(ingested_at) > epoch_us("timestamp") - epoch_us("timestamp") % 60000000 + 60000000) AS late,
  max(CAST(floor((epoch_us(ingested_at) - epoch_us("timestamp")) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM reading_archive)
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
