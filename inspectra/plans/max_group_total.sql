SELECT max(total) AS max_total FROM (SELECT dba_name, count(*) AS total FROM filter_inspections WHERE dba_name IS NOT NULL GROUP BY dba_name)
