SELECT movieid, title, count(rating) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       median(rating) AS median_rating, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM movie_catalog LEFT JOIN current_ratings USING (movieid)
GROUP BY ALL
