SELECT zip, year, count(*) AS inspections,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS fail,
       round_even(CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) * 100, 0) / 100 AS fail_rate
FROM (
  SELECT CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip,
         CAST(year(inspection_date) AS INTEGER) AS year,
         lower(regexp_replace(results, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'fail' AS failed
  FROM filter_inspections WHERE zip IS NOT NULL AND inspection_date IS NOT NULL
) GROUP BY zip, year
