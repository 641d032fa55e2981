-- Feed records with the id, license and ZIP parsed as whole numbers.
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
