SELECT ingest_seq,
       replace(upper(coalesce(aka_name, dba_name)), 'ẞ', 'SS') AS dba_name,
       replace(upper(coalesce(aka_name, dba_name)), 'ẞ', 'SS') AS aka_name
FROM inspection_feed
