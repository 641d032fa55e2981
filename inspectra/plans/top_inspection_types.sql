SELECT inspection_type, count FROM (
  SELECT regexp_replace(inspection_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS inspection_type, count(*) AS count
  FROM filter_inspections WHERE inspection_type IS NOT NULL GROUP BY 1
) ORDER BY count DESC, inspection_type LIMIT 10
