SELECT code, count FROM (
  SELECT code, count(*) AS count FROM (SELECT unnest(violation_num_list) AS code FROM filter_inspections)
  WHERE code IS NOT NULL GROUP BY code
) ORDER BY count DESC, code LIMIT 10
