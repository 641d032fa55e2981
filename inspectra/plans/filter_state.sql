SELECT ingest_seq, state FROM inspection_feed WHERE state = 'IL'
