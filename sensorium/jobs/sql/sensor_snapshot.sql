WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
win AS (SELECT * FROM current WHERE "timestamp" > TIMESTAMPTZ '2026-06-15 12:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-06-15 12:00:30+00'),
sensors AS (SELECT DISTINCT sensor_id FROM reading_archive WHERE sensor_id IS NOT NULL)
SELECT s.sensor_id,
  coalesce((SELECT temperature FROM win AS w WHERE w.sensor_id = s.sensor_id AND temperature IS NOT NULL ORDER BY "timestamp" DESC, id DESC LIMIT 1), 20.0) AS temperature,
  coalesce((SELECT humidity FROM win AS w WHERE w.sensor_id = s.sensor_id AND humidity IS NOT NULL ORDER BY "timestamp" DESC, id DESC LIMIT 1), 80.0) AS humidity,
  (SELECT count(*) FROM win AS w WHERE w.sensor_id = s.sensor_id) AS readings
FROM sensors AS s
