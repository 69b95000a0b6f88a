-- The number of rows of each published result.
SELECT 'movies' AS table_name, count(*) AS n_rows FROM movie_dimension
UNION ALL SELECT 'rating', count(*) FROM ratings
UNION ALL SELECT 'rating_time', count(*) FROM (SELECT DISTINCT timestamp FROM ratings)
UNION ALL SELECT 'movie_for_search', count(*) FROM feed_rows
