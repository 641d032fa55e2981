SELECT column_name AS "column", CAST(nulls AS BIGINT) AS nulls FROM (
  SELECT
    count(*) FILTER (WHERE inspection_id IS NULL) AS inspection_id,
    count(*) FILTER (WHERE dba_name IS NULL) AS dba_name,
    count(*) FILTER (WHERE aka_name IS NULL) AS aka_name,
    count(*) FILTER (WHERE license_number IS NULL) AS license_number,
    count(*) FILTER (WHERE facility_type IS NULL) AS facility_type,
    count(*) FILTER (WHERE risk IS NULL) AS risk,
    count(*) FILTER (WHERE address IS NULL) AS address,
    count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE state IS NULL) AS state,
    count(*) FILTER (WHERE zip IS NULL) AS zip,
    count(*) FILTER (WHERE inspection_date IS NULL) AS inspection_date,
    count(*) FILTER (WHERE inspection_type IS NULL) AS inspection_type,
    count(*) FILTER (WHERE results IS NULL) AS results,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude,
    count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE violations IS NULL) AS violations,
    count(*) FILTER (WHERE facility_type_clean IS NULL) AS facility_type_clean,
    count(*) FILTER (WHERE violations_list IS NULL) AS violations_list,
    count(*) FILTER (WHERE violation_num_list IS NULL) AS violation_num_list
  FROM clean_inspections
) UNPIVOT (nulls FOR column_name IN (inspection_id, dba_name, aka_name, license_number, facility_type, risk, address,
  city, state, zip, inspection_date, inspection_type, results, latitude, longitude, violations, facility_type_clean,
  violations_list, violation_num_list))
