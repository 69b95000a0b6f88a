WITH classified AS (
    SELECT userid, movieid, CASE
        WHEN rating IS NULL THEN 'missing_rating'
        WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'off_scale'
        WHEN coalesce(timestamp, 0) <= 0 THEN 'bad_time'
        WHEN row_number() OVER (PARTITION BY userid, movieid, rating, timestamp) > 1 THEN 'repeated'
        WHEN c.userid IS NULL THEN 'superseded'
        ELSE 'current' END AS verdict
    FROM ratings LEFT JOIN current_ratings c USING (userid, movieid, rating, timestamp)
)
SELECT verdict, count(*) AS n_rows, count(DISTINCT userid) AS n_users, count(DISTINCT movieid) AS n_movies
FROM classified GROUP BY verdict
