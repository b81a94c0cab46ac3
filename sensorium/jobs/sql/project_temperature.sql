SELECT DISTINCT id, "timestamp", temperature AS value, seq FROM reading_archive
