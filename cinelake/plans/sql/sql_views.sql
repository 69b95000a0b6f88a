SELECT dayofweek(rated)::INT + 1 AS weekday, hour(rated)::INT AS hour,
       count(*) AS n_ratings, count(DISTINCT userid) AS n_users,
       avg(rating) FILTER (rating BETWEEN 0.5 AND 5) AS mean_rating,
       count(*) FILTER (movieid IN (SELECT ml_movie_id FROM movie_dimension)) AS n_with_movie,
       count(*) FILTER (
           movieid IN (SELECT ml_movie_id FROM movie_dimension JOIN feed_rows ON tmdb_id = tmdb_movie_id)
       ) AS n_searchable
FROM timed_ratings WHERE timestamp IS NOT NULL
GROUP BY 1, 2
