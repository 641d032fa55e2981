SELECT ingest_seq, facility_type,
  replace(replace(replace(
    regexp_replace(lower(facility_type), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
    '-', ' '), '_', ' '), '/', ' ') AS facility_type_clean
FROM inspection_feed
