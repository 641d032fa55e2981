WITH rec AS (SELECT city AS raw_city, count(*) AS records FROM inspection_feed GROUP BY city),
     top AS (SELECT raw_city, max(score) AS best_score FROM city_scores GROUP BY raw_city)
SELECT r.raw_city, r.records, b.city AS canonical, t.best_score
FROM rec r LEFT JOIN top t ON r.raw_city = t.raw_city LEFT JOIN city_best b ON r.raw_city = b.raw_city
