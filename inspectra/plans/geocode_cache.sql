SELECT query, request_id,
  CASE WHEN json_array_length(body, '$.features[0].geometry.coordinates') >= 2
       THEN TRY_CAST(body ->> '$.features[0].geometry.coordinates[1]' AS DOUBLE) END AS latitude,
  CASE WHEN json_array_length(body, '$.features[0].geometry.coordinates') >= 2
       THEN TRY_CAST(body ->> '$.features[0].geometry.coordinates[0]' AS DOUBLE) END AS longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, request_id DESC) AS rk
  FROM geocode_replies
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body, '$.features') = 'ARRAY'
) WHERE rk = 1
