WITH inc AS (
  SELECT * FROM clean_detail WHERE raw_latitude IS NULL OR raw_longitude IS NULL
), cache AS (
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
), keys AS (
  SELECT DISTINCT address_key FROM inc WHERE address_key IS NOT NULL
)
SELECT
  (SELECT count(*) FROM inc) AS incomplete,
  (SELECT count(*) FROM inc WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS resolved,
  (SELECT count(*) FROM inc WHERE latitude IS NULL OR longitude IS NULL) AS unresolved,
  (SELECT count(*) FROM keys) AS keys,
  (SELECT count(*) FROM keys k JOIN cache c ON k.address_key = c.query WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL) AS keys_found
