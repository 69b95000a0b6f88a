SELECT date_trunc('week', make_timestamp(timestamp * 1000000))::DATE AS week_start,
       coalesce(genre, '(no genres listed)') AS genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM valid_ratings LEFT JOIN movie_genres USING (movieid) GROUP BY 1, 2
