SELECT inspection_id, address_key FROM clean_detail
