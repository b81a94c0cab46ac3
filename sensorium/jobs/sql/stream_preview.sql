SELECT DISTINCT * FROM reading_archive ORDER BY seq LIMIT 10
