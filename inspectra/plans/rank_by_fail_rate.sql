WITH rates AS (
  SELECT dba_name, count(*) AS total,
         CAST(count(*) FILTER (WHERE lower(regexp_replace(results, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'fail') AS BIGINT) AS fail
  FROM filter_inspections WHERE dba_name IS NOT NULL GROUP BY dba_name
), rounded AS (
  SELECT dba_name, total, fail, round_even(CAST(fail AS DOUBLE) / total * 100, 0) / 100 AS fail_rate FROM rates
)
SELECT dba_name, total, fail, fail_rate,
       CAST(row_number() OVER (ORDER BY fail_rate DESC, dba_name) AS INTEGER) AS rank
FROM rounded WHERE total >= 5
