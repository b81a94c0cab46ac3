SELECT DISTINCT id, CAST(NULL AS BIGINT) AS sensor_id, temperature, humidity,
       timezone('UTC', epoch_ms("timestamp"."time")) AS "timestamp",
       CAST(epoch_ms("timestamp"."time") AS DATE) AS event_date
FROM legacy_archive
