SELECT CAST(year(inspection_date) AS INTEGER) AS year, count(*) AS inspections
FROM filter_inspections
WHERE results IN ('Pass', 'Fail', 'Pass w/ Conditions', 'Not Ready', 'No Entry')
GROUP BY 1
