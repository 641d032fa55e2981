SELECT ingest_seq, inspection_type, inspection_id, license_number, facility_type, risk, zip FROM inspection_feed
WHERE inspection_type IS NOT NULL AND inspection_id IS NOT NULL AND license_number IS NOT NULL
  AND facility_type IS NOT NULL AND risk IS NOT NULL AND zip IS NOT NULL
