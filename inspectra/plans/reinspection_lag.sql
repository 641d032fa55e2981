SELECT f.inspection_id, f.license_number, f.inspection_date,
  (SELECT min(o.inspection_date) FROM clean_inspections o
    WHERE o.license_number = f.license_number AND o.inspection_date > f.inspection_date) AS next_inspection_date,
  CAST(datediff('day', f.inspection_date,
    (SELECT min(o.inspection_date) FROM clean_inspections o
      WHERE o.license_number = f.license_number AND o.inspection_date > f.inspection_date)) AS INTEGER) AS days
FROM clean_inspections f
WHERE f.license_number IS NOT NULL AND f.inspection_date IS NOT NULL
  AND lower(regexp_replace(f.results, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'fail'
