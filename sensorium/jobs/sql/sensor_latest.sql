WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT sensor_id, id, "timestamp", temperature, humidity FROM current
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, id DESC) = 1
