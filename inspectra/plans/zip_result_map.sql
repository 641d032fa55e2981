WITH rows AS (
  SELECT CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip, results
  FROM filter_inspections WHERE zip IS NOT NULL AND results IS NOT NULL
), t AS (
  SELECT zip,
    count(*) FILTER (WHERE results = 'Pass') AS n_pass,
    count(*) FILTER (WHERE results = 'Fail') AS n_fail,
    count(*) FILTER (WHERE results = 'Pass w/ Conditions') AS n_cond,
    count(*) FILTER (WHERE results = 'Not Ready') AS n_ready,
    count(*) FILTER (WHERE results = 'No Entry') AS n_entry,
    count(*) AS total_inspections
  FROM rows GROUP BY zip
)
SELECT t.zip,
  round_even(CAST(n_pass AS DOUBLE) / total_inspections * 100 * 10, 0) / 10 AS "Pass",
  round_even(CAST(n_fail AS DOUBLE) / total_inspections * 100 * 10, 0) / 10 AS "Fail",
  round_even(CAST(n_cond AS DOUBLE) / total_inspections * 100 * 10, 0) / 10 AS "Pass w/ Conditions",
  round_even(CAST(n_ready AS DOUBLE) / total_inspections * 100 * 10, 0) / 10 AS "Not Ready",
  round_even(CAST(n_entry AS DOUBLE) / total_inspections * 100 * 10, 0) / 10 AS "No Entry",
  t.total_inspections, z.latitude, z.longitude
FROM t JOIN zip_centroids z ON t.zip = z.zip
WHERE z.latitude IS NOT NULL AND z.longitude IS NOT NULL
