SELECT inspection_id, latitude, longitude, backfilled FROM clean_detail
