WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-06-15 00:00:00+00', TIMESTAMPTZ '2026-06-16 00:00:00+00', INTERVAL 10 SECOND)) AS tick)
SELECT t.tick,
  coalesce((SELECT c.temperature FROM current AS c
            WHERE c.temperature IS NOT NULL AND c."timestamp" <= t.tick
            ORDER BY c."timestamp" DESC, c.id DESC LIMIT 1), 20.0) AS temperature,
  coalesce((SELECT c.humidity FROM current AS c
            WHERE c.humidity IS NOT NULL AND c."timestamp" <= t.tick
            ORDER BY c."timestamp" DESC, c.id DESC LIMIT 1), 80.0) AS humidity
FROM ticks AS t
