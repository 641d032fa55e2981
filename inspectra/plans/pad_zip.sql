SELECT inspection_id, zip, CASE WHEN length(zip) >= 5 THEN zip ELSE lpad(zip, 5, '0') END AS padded
FROM clean_inspections WHERE zip IS NOT NULL
