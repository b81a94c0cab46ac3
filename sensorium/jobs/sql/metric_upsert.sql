WITH current AS (SELECT * FROM reading_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT 'temperature' AS metric, id, "timestamp", temperature AS value FROM current
UNION ALL
SELECT 'humidity' AS metric, id, "timestamp", humidity AS value FROM current
