WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
win AS (SELECT * FROM current WHERE "timestamp" > TIMESTAMPTZ '2026-06-15 12:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-06-15 12:00:30+00')
SELECT TIMESTAMPTZ '2026-06-15 12:00:30+00' AS as_of,
  coalesce((SELECT temperature FROM win WHERE temperature IS NOT NULL ORDER BY "timestamp" DESC, id DESC LIMIT 1), 20.0) AS temperature,
  coalesce((SELECT humidity FROM win WHERE humidity IS NOT NULL ORDER BY "timestamp" DESC, id DESC LIMIT 1), 80.0) AS humidity
