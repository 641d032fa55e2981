SELECT ingest_seq, results FROM inspection_feed
WHERE results IS NULL OR results NOT IN ('Out of Business', 'Business Not Located')
