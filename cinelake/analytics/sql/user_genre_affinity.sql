WITH everyone AS (
    SELECT userid, count(*) AS n_all, avg(rating) AS user_mean FROM current_ratings GROUP BY userid
), cells AS (
    SELECT userid, genre, count(*) AS n_ratings, sum(rating) AS total
    FROM current_ratings JOIN movie_genres USING (movieid) GROUP BY ALL
)
SELECT userid, (row_number() OVER (PARTITION BY userid ORDER BY n_ratings DESC, total DESC, genre))::INT AS rank,
       genre, n_ratings, n_ratings / n_all AS share, total / n_ratings AS genre_mean, user_mean
FROM cells JOIN everyone USING (userid)
QUALIFY rank <= 3
