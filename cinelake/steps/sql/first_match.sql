SELECT DISTINCT ON (ml_movie_id) * FROM movie_dimension ORDER BY ALL NULLS LAST
