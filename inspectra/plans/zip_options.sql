SELECT DISTINCT zip FROM clean_inspections WHERE zip IS NOT NULL ORDER BY zip
