WITH a AS (
  SELECT coalesce(avg(temperature), 20.0) AS temperature, coalesce(avg(humidity), 80.0) AS humidity
  FROM (SELECT DISTINCT * FROM reading_archive)
)
SELECT temperature, humidity, CAST(json_object('temperature', temperature, 'humidity', humidity) AS VARCHAR) AS payload FROM a
