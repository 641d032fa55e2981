SELECT inspection_id, violation_num_list FROM clean_inspections
