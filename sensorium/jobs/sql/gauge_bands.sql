SELECT DISTINCT seq, temperature, CASE WHEN temperature IS NULL THEN NULL WHEN temperature < 75 THEN 'normal' WHEN temperature < 90 THEN 'yellow' WHEN temperature <= 100 THEN 'red' ELSE 'over' END AS temperature_band, humidity, CASE WHEN humidity IS NULL THEN NULL WHEN humidity < 75 THEN 'normal' WHEN humidity < 90 THEN 'yellow' WHEN humidity <= 100 THEN 'red' ELSE 'over' END AS humidity_band
FROM reading_archive
