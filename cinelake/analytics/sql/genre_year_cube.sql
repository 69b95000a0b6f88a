WITH rated AS (
    SELECT *, year(make_timestamp(timestamp * 1000000))::INT AS year FROM valid_ratings
), by_genre AS (
    SELECT rated.*, coalesce(genre, '(no genres listed)') AS genre FROM rated LEFT JOIN movie_genres USING (movieid)
), cells AS (
    SELECT 'genre_year' AS level, genre, year, userid, movieid, rating FROM by_genre
    UNION ALL SELECT 'genre', genre, NULL, userid, movieid, rating FROM by_genre
    UNION ALL SELECT 'year', NULL, year, userid, movieid, rating FROM rated
    UNION ALL SELECT 'total', NULL, NULL, userid, movieid, rating FROM rated
)
SELECT level, genre, year, count(*) AS n_ratings, count(DISTINCT userid) AS n_users,
       count(DISTINCT movieid) AS n_movies, avg(rating) AS mean_rating
FROM cells GROUP BY ALL
