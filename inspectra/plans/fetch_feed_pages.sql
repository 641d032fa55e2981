SELECT ingest_seq, inspection_id, dba_name, aka_name, license_number, facility_type, risk, address, city, state, zip,
       inspection_date, inspection_type, results, violations, latitude, longitude
FROM inspection_feed
