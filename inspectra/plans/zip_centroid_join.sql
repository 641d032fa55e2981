WITH t AS (
  SELECT CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS zip, count(*) AS total_inspections
  FROM filter_inspections WHERE zip IS NOT NULL AND results IS NOT NULL GROUP BY 1
)
SELECT t.zip, t.total_inspections, z.latitude, z.longitude
FROM t JOIN zip_centroids z ON t.zip = z.zip
WHERE z.latitude IS NOT NULL AND z.longitude IS NOT NULL
