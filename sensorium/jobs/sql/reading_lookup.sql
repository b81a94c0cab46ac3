SELECT DISTINCT * FROM reading_archive WHERE id IN (SELECT DISTINCT id FROM reading_archive ORDER BY id LIMIT 10)
