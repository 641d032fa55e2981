WITH req AS (
  SELECT DISTINCT address_key FROM clean_detail
  WHERE (raw_latitude IS NULL OR raw_longitude IS NULL) AND address_key IS NOT NULL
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
)
SELECT r.address_key,
       CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lat END AS latitude,
       CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lon END AS longitude,
       coalesce(c.lat IS NOT NULL AND c.lon IS NOT NULL, false) AS found
FROM req r LEFT JOIN cache c ON r.address_key = c.query
