SELECT DISTINCT id, "timestamp", humidity AS value, seq FROM reading_archive
