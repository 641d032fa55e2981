-- Every feed record with the first cleaning rule it fails (or kept).
WITH firsts AS (
  SELECT id_num, min(ingest_seq) AS first_seq FROM parsed_feed
  WHERE inspection_type IS NOT NULL AND id_num IS NOT NULL GROUP BY id_num
)
SELECT p.ingest_seq, p.inspection_id,
  CASE WHEN p.inspection_type IS NULL THEN 'null type'
       WHEN p.id_num IS NULL THEN 'bad id'
       WHEN f.first_seq IS NULL THEN 'later copy'
       WHEN p.license_number IS NULL THEN 'null license'
       WHEN p.lic_num = 0 THEN 'zero license'
       WHEN p.facility_type IS NULL THEN 'null facility type'
       WHEN p.risk IS NULL THEN 'null risk'
       WHEN p.state IS NULL OR p.state <> 'IL' THEN 'state'
       WHEN b.city IS NULL THEN 'city'
       WHEN p.zip IS NULL THEN 'null zip'
       WHEN p.results IN ('Out of Business', 'Business Not Located') THEN 'excluded result'
       ELSE 'kept' END AS rule
FROM parsed_feed p
LEFT JOIN firsts f ON p.ingest_seq = f.first_seq
LEFT JOIN city_best b ON p.city = b.raw_city
