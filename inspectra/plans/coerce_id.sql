SELECT ingest_seq, id_num AS inspection_id FROM parsed_feed WHERE id_num IS NOT NULL
