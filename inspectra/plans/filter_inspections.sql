SELECT * FROM clean_inspections WHERE inspection_date > DATE '2012-01-01'
