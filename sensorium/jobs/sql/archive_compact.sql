SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM reading_archive
