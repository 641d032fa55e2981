SELECT "constraint", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
  SELECT 'inspection_id not null' AS "constraint", count(*) FILTER (WHERE inspection_id IS NULL) AS violations FROM clean_inspections
  UNION ALL SELECT 'inspection_id unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM clean_inspections WHERE inspection_id IS NOT NULL GROUP BY inspection_id HAVING count(*) > 1)
  UNION ALL SELECT 'dba_name <= 255', count(*) FILTER (WHERE length(dba_name) > 255) FROM clean_inspections
  UNION ALL SELECT 'aka_name <= 255', count(*) FILTER (WHERE length(aka_name) > 255) FROM clean_inspections
  UNION ALL SELECT 'facility_type <= 255', count(*) FILTER (WHERE length(facility_type) > 255) FROM clean_inspections
  UNION ALL SELECT 'risk <= 100', count(*) FILTER (WHERE length(risk) > 100) FROM clean_inspections
  UNION ALL SELECT 'city <= 100', count(*) FILTER (WHERE length(city) > 100) FROM clean_inspections
  UNION ALL SELECT 'state <= 2', count(*) FILTER (WHERE length(state) > 2) FROM clean_inspections
  UNION ALL SELECT 'zip <= 10', count(*) FILTER (WHERE length(zip) > 10) FROM clean_inspections
  UNION ALL SELECT 'inspection_type <= 255', count(*) FILTER (WHERE length(inspection_type) > 255) FROM clean_inspections
  UNION ALL SELECT 'results <= 100', count(*) FILTER (WHERE length(results) > 100) FROM clean_inspections
  UNION ALL SELECT 'facility_type_clean <= 255', count(*) FILTER (WHERE length(facility_type_clean) > 255) FROM clean_inspections
)
