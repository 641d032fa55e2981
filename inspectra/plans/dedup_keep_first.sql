SELECT id_num AS inspection_id, ingest_seq, results FROM (
  SELECT *, row_number() OVER (PARTITION BY id_num ORDER BY ingest_seq) AS rn
  FROM parsed_feed WHERE inspection_type IS NOT NULL AND id_num IS NOT NULL
) WHERE rn = 1
