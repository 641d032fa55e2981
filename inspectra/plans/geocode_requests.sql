SELECT address_key, count(*) AS rows FROM clean_detail
WHERE (raw_latitude IS NULL OR raw_longitude IS NULL) AND address_key IS NOT NULL GROUP BY address_key
