SELECT CAST(year(inspection_date) AS INTEGER) AS year, code, count(*) AS count FROM (
  SELECT inspection_date, unnest(violation_num_list) AS code FROM filter_inspections WHERE inspection_date IS NOT NULL
) WHERE code IS NOT NULL GROUP BY 1, 2
