SELECT inspection_id, raw_latitude, raw_longitude FROM clean_detail WHERE raw_latitude IS NULL OR raw_longitude IS NULL
