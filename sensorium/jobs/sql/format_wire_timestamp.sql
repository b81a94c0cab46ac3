SELECT DISTINCT seq, "timestamp",
  strftime(timezone('UTC', "timestamp") - INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS wire
FROM reading_archive
WHERE "timestamp" IS NOT NULL
