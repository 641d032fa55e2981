-- Every distinct raw city against every canonical name: LCS length and score.
WITH vocab AS (
  SELECT ordinal, canonical,
         regexp_replace(lower(canonical), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS norm
  FROM city_names
), cities AS (
  SELECT raw_city,
         regexp_replace(lower(replace(upper(raw_city), 'ẞ', 'SS')), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS raw_norm
  FROM (SELECT DISTINCT city AS raw_city FROM inspection_feed WHERE city IS NOT NULL)
), pairs AS (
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
)
SELECT raw_city, ordinal, canonical, la, lb, lcs,
  CASE WHEN la + lb = 0 THEN 0.0 ELSE 200.0 * lcs / (la + lb) END AS score
FROM pairs
