WITH r AS (
  SELECT license_number, inspection_date, inspection_id,
    coalesce(lower(regexp_replace(results, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'fail', false) AS failed
  FROM clean_inspections WHERE license_number IS NOT NULL AND inspection_date IS NOT NULL
), g AS (
  SELECT *, row_number() OVER (PARTITION BY license_number ORDER BY inspection_date, inspection_id)
          - row_number() OVER (PARTITION BY license_number, failed ORDER BY inspection_date, inspection_id) AS grp
  FROM r
), runs AS (
  SELECT license_number, grp, count(*) AS len FROM g WHERE failed GROUP BY license_number, grp
)
SELECT license_number, max(len) AS longest_run, count(*) FILTER (WHERE len >= 2) AS runs
FROM runs GROUP BY license_number HAVING max(len) >= 2
