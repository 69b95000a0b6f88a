SELECT movieid, count(*) AS n_users, avg(rating) AS mean_rating, max(timestamp) AS last_timestamp
FROM current_ratings GROUP BY movieid
