SELECT year(rated)::INT AS year, month(rated)::INT AS month, count(*) AS n_ratings, count(DISTINCT userid) AS n_users,
       greatest(count(DISTINCT timestamp), 1) AS n_time_rows
FROM timed_ratings GROUP BY 1, 2
