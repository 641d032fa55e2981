SELECT ingest_seq, lic_num AS license_number FROM parsed_feed
WHERE license_number IS NOT NULL AND (lic_num IS NULL OR lic_num <> 0)
