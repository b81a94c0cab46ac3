SELECT '0' AS id, avg(temperature) AS temperature, avg(humidity) AS humidity FROM (SELECT DISTINCT * FROM reading_archive)
