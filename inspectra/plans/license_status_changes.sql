SELECT license_number, inspection_id, inspection_date, previous_risk, risk FROM (
  SELECT license_number, inspection_id, inspection_date, risk,
         lag(risk) OVER (PARTITION BY license_number ORDER BY inspection_date, inspection_id) AS previous_risk
  FROM clean_inspections WHERE license_number IS NOT NULL AND inspection_date IS NOT NULL
) WHERE previous_risk IS NOT NULL AND previous_risk IS DISTINCT FROM risk
