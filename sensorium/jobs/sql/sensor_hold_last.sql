WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
sensors AS (SELECT DISTINCT sensor_id FROM current WHERE sensor_id IS NOT NULL),
ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-06-15 12:00:00+00', TIMESTAMPTZ '2026-06-15 13:00:00+00', INTERVAL 60 SECOND)) AS tick)
SELECT s.sensor_id, t.tick,
  coalesce((SELECT c.temperature FROM current AS c
            WHERE c.sensor_id = s.sensor_id AND c.temperature IS NOT NULL AND c."timestamp" <= t.tick
            ORDER BY c."timestamp" DESC, c.id DESC LIMIT 1), 20.0) AS temperature,
  coalesce((SELECT c.humidity FROM current AS c
            WHERE c.sensor_id = s.sensor_id AND c.humidity IS NOT NULL AND c."timestamp" <= t.tick
            ORDER BY c."timestamp" DESC, c.id DESC LIMIT 1), 80.0) AS humidity
FROM sensors AS s CROSS JOIN ticks AS t
