WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
newest AS (
  SELECT 'temperature' AS metric, id, "timestamp", temperature AS value FROM current
  WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL
  QUALIFY row_number() OVER (ORDER BY "timestamp" DESC, id DESC) = 1
  UNION ALL
  SELECT 'humidity' AS metric, id, "timestamp", humidity AS value FROM current
  WHERE "timestamp" IS NOT NULL AND humidity IS NOT NULL
  QUALIFY row_number() OVER (ORDER BY "timestamp" DESC, id DESC) = 1
)
SELECT m.metric, n.id, n."timestamp", n.value
FROM (VALUES ('temperature'), ('humidity')) AS m(metric) LEFT JOIN newest AS n ON n.metric = m.metric
