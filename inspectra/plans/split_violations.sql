SELECT inspection_id, violations_list FROM clean_inspections
