WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id, "timestamp", temperature AS value FROM current
WHERE "timestamp" > TIMESTAMPTZ '2026-06-20 12:00:00+00'
