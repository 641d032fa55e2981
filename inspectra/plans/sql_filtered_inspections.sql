SELECT * FROM filter_inspections
