SELECT ingest_seq, d AS inspection_date, CAST(year(d) AS INTEGER) AS year FROM (
  SELECT ingest_seq,
    CASE WHEN regexp_full_match(coalesce(inspection_date, ''),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}')
         THEN TRY_CAST(substr(inspection_date, 1, 10) AS DATE) END AS d
  FROM inspection_feed
)
