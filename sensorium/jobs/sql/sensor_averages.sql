SELECT sensor_id, avg(temperature) AS temperature, avg(humidity) AS humidity, count(*) AS readings
FROM (SELECT DISTINCT * FROM reading_archive) GROUP BY ALL
