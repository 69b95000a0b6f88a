WITH audiences AS (
    SELECT movieid, date_trunc('month', make_timestamp(timestamp * 1000000))::DATE AS month,
           count(DISTINCT userid) AS n_users
    FROM valid_ratings GROUP BY ALL
), gains AS (
    SELECT a.*, coalesce(b.n_users, 0) AS n_users_before, a.n_users - coalesce(b.n_users, 0) AS gain
    FROM audiences a LEFT JOIN audiences b ON b.movieid = a.movieid AND b.month = a.month - INTERVAL 1 MONTH
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY gain DESC, movieid))::INT AS rank,
       movieid, title, n_users, n_users_before, gain
FROM gains LEFT JOIN movie_catalog USING (movieid) WHERE gain > 0
QUALIFY rank <= 10
