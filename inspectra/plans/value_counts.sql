SELECT results AS value, count(*) AS count FROM clean_inspections WHERE results IS NOT NULL GROUP BY results
