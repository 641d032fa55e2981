SELECT inspection_id, CAST(pos - 1 AS INTEGER) AS position, entry,
       CASE WHEN regexp_matches(entry, '^[0-9]') THEN TRY_CAST(regexp_extract(entry, '^[0-9]+') AS INTEGER) END AS code
FROM (
  SELECT inspection_id, unnest(violations_list) AS entry, unnest(range(1, len(violations_list) + 1)) AS pos
  FROM clean_inspections
)
