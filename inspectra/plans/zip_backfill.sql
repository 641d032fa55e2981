WITH agreed AS (
  SELECT address, min(zip) AS fix FROM zip_fixes GROUP BY address HAVING count(DISTINCT zip) = 1
)
SELECT f.ingest_seq, f.address, a.fix AS zip FROM inspection_feed f LEFT JOIN agreed a ON f.address = a.address
WHERE f.zip IS NULL
