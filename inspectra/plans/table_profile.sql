SELECT "column", "type", CAST(non_null AS BIGINT) AS non_null, (SELECT count(*) FROM inspection_feed) AS rows FROM (
  SELECT 'ingest_seq' AS "column", 'bigint' AS "type", count(ingest_seq) AS non_null FROM inspection_feed
  UNION ALL SELECT 'fetched_at', 'timestamp', count(fetched_at) FROM inspection_feed
  UNION ALL SELECT 'inspection_id', 'string', count(inspection_id) FROM inspection_feed
  UNION ALL SELECT 'dba_name', 'string', count(dba_name) FROM inspection_feed
  UNION ALL SELECT 'aka_name', 'string', count(aka_name) FROM inspection_feed
  UNION ALL SELECT 'license_number', 'string', count(license_number) FROM inspection_feed
  UNION ALL SELECT 'facility_type', 'string', count(facility_type) FROM inspection_feed
  UNION ALL SELECT 'risk', 'string', count(risk) FROM inspection_feed
  UNION ALL SELECT 'address', 'string', count(address) FROM inspection_feed
  UNION ALL SELECT 'city', 'string', count(city) FROM inspection_feed
  UNION ALL SELECT 'state', 'string', count(state) FROM inspection_feed
  UNION ALL SELECT 'zip', 'string', count(zip) FROM inspection_feed
  UNION ALL SELECT 'inspection_date', 'string', count(inspection_date) FROM inspection_feed
  UNION ALL SELECT 'inspection_type', 'string', count(inspection_type) FROM inspection_feed
  UNION ALL SELECT 'results', 'string', count(results) FROM inspection_feed
  UNION ALL SELECT 'violations', 'string', count(violations) FROM inspection_feed
  UNION ALL SELECT 'latitude', 'string', count(latitude) FROM inspection_feed
  UNION ALL SELECT 'longitude', 'string', count(longitude) FROM inspection_feed
  UNION ALL SELECT 'location', 'struct<latitude:string,longitude:string,human_address:string>', count(location) FROM inspection_feed
  UNION ALL SELECT 'computed_region_1', 'string', count(computed_region_1) FROM inspection_feed
  UNION ALL SELECT 'computed_region_2', 'string', count(computed_region_2) FROM inspection_feed
  UNION ALL SELECT 'computed_region_3', 'string', count(computed_region_3) FROM inspection_feed
  UNION ALL SELECT 'computed_region_4', 'string', count(computed_region_4) FROM inspection_feed
  UNION ALL SELECT 'computed_region_5', 'string', count(computed_region_5) FROM inspection_feed
)
