SELECT id, count(*) AS arrivals, min(seq) AS first_seq, max(seq) AS last_seq,
  count(DISTINCT struct_pack(s := sensor_id, t := temperature, h := humidity, ts := "timestamp")) > 1 AS changed
FROM (SELECT DISTINCT * FROM reading_archive)
GROUP BY id
HAVING count(*) >= 2
