SELECT count(*) AS count FROM clean_inspections WHERE results = 'Fail' AND (violations IS NULL OR violations = '')
