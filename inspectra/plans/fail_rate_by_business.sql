SELECT dba_name, count(*) AS total,
       CAST(count(*) FILTER (WHERE lower(regexp_replace(results, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'fail') AS BIGINT) AS fail,
       round_even(CAST(count(*) FILTER (WHERE lower(regexp_replace(results, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'fail') AS DOUBLE) / count(*) * 100, 0) / 100 AS fail_rate
FROM filter_inspections WHERE dba_name IS NOT NULL GROUP BY dba_name
