WITH c AS (SELECT results AS result, count(*) AS count FROM filter_inspections WHERE results IS NOT NULL GROUP BY results)
SELECT result, count, count / (SELECT CAST(sum(count) AS DOUBLE) FROM c) * 100.0 AS percent FROM c
