-- The published inspections table with helper columns (feed position, raw
-- coordinate text, geocoder key), stated independently of the Spark plan:
-- window-based first copy per id, full score matrix for the town match.
WITH raw AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(coalesce(inspection_id, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
         WHEN regexp_matches(inspection_id, '[eE]') THEN TRY_CAST(trunc(TRY_CAST(inspection_id AS DOUBLE)) AS BIGINT)
         WHEN regexp_extract(inspection_id, '^[+-]?([0-9]*)', 1) = '' THEN 0
         ELSE TRY_CAST(regexp_extract(inspection_id, '^([+-]?[0-9]*)', 1) AS BIGINT) END AS id_num,
    CASE WHEN NOT regexp_full_match(coalesce(license_number, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
         WHEN regexp_matches(license_number, '[eE]') THEN TRY_CAST(trunc(TRY_CAST(license_number AS DOUBLE)) AS BIGINT)
         WHEN regexp_extract(license_number, '^[+-]?([0-9]*)', 1) = '' THEN 0
         ELSE TRY_CAST(regexp_extract(license_number, '^([+-]?[0-9]*)', 1) AS BIGINT) END AS lic_num,
    CASE WHEN NOT regexp_full_match(coalesce(zip, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
         WHEN regexp_matches(zip, '[eE]') THEN TRY_CAST(trunc(TRY_CAST(zip AS DOUBLE)) AS BIGINT)
         WHEN regexp_extract(zip, '^[+-]?([0-9]*)', 1) = '' THEN 0
         ELSE TRY_CAST(regexp_extract(zip, '^([+-]?[0-9]*)', 1) AS BIGINT) END AS zip_num
  FROM inspection_feed
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_num ORDER BY ingest_seq) AS rn
    FROM raw WHERE inspection_type IS NOT NULL AND id_num IS NOT NULL
  ) WHERE rn = 1
),
vocab AS (
  SELECT ordinal, canonical,
         regexp_replace(lower(canonical), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS norm
  FROM city_names
),
cities AS (
  SELECT raw_city,
         regexp_replace(lower(replace(upper(raw_city), 'ẞ', 'SS')), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS raw_norm
  FROM (SELECT DISTINCT city AS raw_city FROM inspection_feed WHERE city IS NOT NULL)
),
pairs AS (
  SELECT raw_city, ordinal, canonical, length(raw_norm) AS la, length(norm) AS lb,
    CASE WHEN length(raw_norm) = 0 OR length(norm) = 0 THEN 0 ELSE
      length(norm) - bit_count(list_reduce(
        list_filter(string_split(raw_norm, ''), lambda ch: ch <> ''),
        lambda v, ch: ((v + (v & list_reduce(list_transform(range(length(norm)),
                                lambda j: CASE WHEN substr(norm, j + 1, 1) = ch THEN (1::BIGINT << j) ELSE 0::BIGINT END),
                              lambda x, y: x | y, 0::BIGINT)))
                      | (v - (v & list_reduce(list_transform(range(length(norm)),
                                lambda j: CASE WHEN substr(norm, j + 1, 1) = ch THEN (1::BIGINT << j) ELSE 0::BIGINT END),
                              lambda x, y: x | y, 0::BIGINT))))
                     & ((1::BIGINT << length(norm)) - 1),
        (1::BIGINT << length(norm)) - 1))
    END AS lcs
  FROM cities CROSS JOIN vocab
),
best AS (
  SELECT raw_city, canonical AS city FROM (
    SELECT raw_city, canonical,
           row_number() OVER (PARTITION BY raw_city ORDER BY 200.0 * lcs / (la + lb) DESC, ordinal) AS rk
    FROM pairs WHERE la + lb > 0 AND 200 * lcs >= 80 * (la + lb)
  ) WHERE rk = 1
),
cache AS (
  SELECT query,
    CASE WHEN json_array_length(body, '$.features[0].geometry.coordinates') >= 2
         THEN TRY_CAST(body ->> '$.features[0].geometry.coordinates[1]' AS DOUBLE) END AS lat,
    CASE WHEN json_array_length(body, '$.features[0].geometry.coordinates') >= 2
         THEN TRY_CAST(body ->> '$.features[0].geometry.coordinates[0]' AS DOUBLE) END AS lon
  FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, request_id DESC) AS rk
    FROM geocode_replies
    WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body, '$.features') = 'ARRAY'
  ) WHERE rk = 1
),
kept AS (
  SELECT f.*, b.city AS std_city, CAST(f.zip_num AS VARCHAR) AS zip_text
  FROM firsts f JOIN best b ON f.city = b.raw_city
  WHERE f.license_number IS NOT NULL AND (f.lic_num IS NULL OR f.lic_num <> 0)
    AND f.facility_type IS NOT NULL AND f.risk IS NOT NULL AND f.state = 'IL' AND f.zip IS NOT NULL
    AND (f.results IS NULL OR f.results NOT IN ('Out of Business', 'Business Not Located'))
),
keyed AS (
  SELECT *, address || ', ' || std_city || ', ' || state || ' ' || coalesce(zip_text, '') AS address_key FROM kept
)
SELECT
  k.id_num AS inspection_id,
  replace(upper(coalesce(k.aka_name, k.dba_name)), 'ẞ', 'SS') AS dba_name,
  replace(upper(coalesce(k.aka_name, k.dba_name)), 'ẞ', 'SS') AS aka_name,
  k.lic_num AS license_number,
  k.facility_type,
  k.risk,
  k.address,
  k.std_city AS city,
  k.state,
  k.zip_text AS zip,
  CASE WHEN regexp_full_match(coalesce(k.inspection_date, ''),
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}')
       THEN TRY_CAST(substr(k.inspection_date, 1, 10) AS DATE) END AS inspection_date,
  k.inspection_type,
  k.results,
  CASE WHEN k.latitude IS NULL OR k.longitude IS NULL
       THEN CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lat END
       ELSE TRY_CAST(k.latitude AS DOUBLE) END AS latitude,
  CASE WHEN k.latitude IS NULL OR k.longitude IS NULL
       THEN CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lon END
       ELSE TRY_CAST(k.longitude AS DOUBLE) END AS longitude,
  nullif(k.violations, '') AS violations,
  replace(replace(replace(
    regexp_replace(lower(k.facility_type), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
    '-', ' '), '_', ' '), '/', ' ') AS facility_type_clean,
  string_split(coalesce(k.violations, ''), ' | ') AS violations_list,
  list_transform(
    list_filter(string_split(coalesce(k.violations, ''), ' | '), lambda e: regexp_matches(e, '^[0-9]')),
    lambda e: TRY_CAST(regexp_extract(e, '^[0-9]+') AS INTEGER)) AS violation_num_list,
  k.ingest_seq,
  k.city AS raw_city,
  k.latitude AS raw_latitude,
  k.longitude AS raw_longitude,
  k.address_key,
  k.latitude IS NULL OR k.longitude IS NULL AS backfilled
FROM keyed k LEFT JOIN cache c ON k.address_key = c.query
