-- The chosen canonical name of each raw city scoring at least 80 (ties to the smallest ordinal).
SELECT raw_city, canonical AS city, score FROM (
  SELECT raw_city, canonical, score, row_number() OVER (PARTITION BY raw_city ORDER BY score DESC, ordinal) AS rk
  FROM city_scores WHERE la + lb > 0 AND 200 * lcs >= 80 * (la + lb)
) WHERE rk = 1
