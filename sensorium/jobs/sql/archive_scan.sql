SELECT * FROM reading_archive WHERE "timestamp" >= TIMESTAMPTZ '2026-06-20 00:00:00+00'
