SELECT ingest_seq, CAST(zip_num AS VARCHAR) AS zip FROM parsed_feed WHERE zip IS NOT NULL
