SELECT sum(temperature) AS temperature_sum, sum(humidity) AS humidity_sum, count(*) AS readings,
  count(temperature) AS temperature_count, count(humidity) AS humidity_count
FROM (SELECT DISTINCT * FROM reading_archive)
