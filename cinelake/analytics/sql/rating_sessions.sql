WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY userid ORDER BY timestamp) AS gap
    FROM (SELECT DISTINCT * FROM ratings WHERE timestamp > 0)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY userid ORDER BY timestamp) AS number
    FROM gaps
)
SELECT userid, number::INT AS session_no, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp,
       count(*) AS n_ratings, count(DISTINCT movieid) AS n_movies,
       avg(rating) FILTER (rating BETWEEN 0.5 AND 5) AS mean_rating
FROM numbered GROUP BY ALL
