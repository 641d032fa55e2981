SELECT DISTINCT results AS value FROM clean_inspections
