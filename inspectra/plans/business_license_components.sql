WITH RECURSIVE edges AS (
  SELECT DISTINCT license_number AS l, dba_name AS n FROM clean_inspections
  WHERE license_number IS NOT NULL AND dba_name IS NOT NULL
), linked AS (
  SELECT DISTINCT a.l AS a, b.l AS b FROM edges a JOIN edges b ON a.n = b.n
), reach(a, b) AS (
  SELECT a, b FROM linked
  UNION
  SELECT r.a, k.b FROM reach r JOIN linked k ON r.b = k.a
)
SELECT a AS license_number, min(b) AS business_id, count(DISTINCT b) AS licenses FROM reach GROUP BY a
