WITH rules AS (
  SELECT * FROM (VALUES ('null type', 1), ('bad id', 2), ('later copy', 3), ('null license', 4), ('zero license', 5),
    ('null facility type', 6), ('null risk', 7), ('state', 8), ('city', 9), ('null zip', 10), ('excluded result', 11))
    AS r(rule, step)
)
SELECT a.ingest_seq, a.inspection_id, a.rule, CAST(r.step AS INTEGER) AS step
FROM drop_attribution a JOIN rules r ON a.rule = r.rule
