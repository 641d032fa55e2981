WITH rules AS (
  SELECT * FROM (VALUES ('null type', 1), ('bad id', 2), ('later copy', 3), ('null license', 4), ('zero license', 5),
    ('null facility type', 6), ('null risk', 7), ('state', 8), ('city', 9), ('null zip', 10), ('excluded result', 11),
    ('kept', 12)) AS r(rule, step)
), counts AS (SELECT rule, count(*) AS n FROM drop_attribution GROUP BY rule)
SELECT r.rule, CAST(r.step AS INTEGER) AS step, CAST(coalesce(c.n, 0) AS BIGINT) AS dropped
FROM rules r LEFT JOIN counts c ON r.rule = c.rule
