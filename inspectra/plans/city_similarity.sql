SELECT raw_city, ordinal, score FROM city_scores
