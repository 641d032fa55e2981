SELECT f.ingest_seq, f.city AS raw_city, b.city, b.score FROM inspection_feed f JOIN city_best b ON f.city = b.raw_city
