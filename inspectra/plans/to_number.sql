SELECT ingest_seq, id_num AS inspection_id, lic_num AS license_number, zip_num AS zip FROM parsed_feed
