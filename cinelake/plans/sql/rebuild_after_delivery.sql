SELECT year(clock)::INT AS year, month(clock)::INT AS month, day(clock)::INT AS day, hour(clock)::INT AS hour,
       week(clock)::INT AS week, dayofweek(clock)::INT + 1 AS weekday,
       count(DISTINCT timestamp) AS n_seconds, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (movieid IN (
           SELECT movieid FROM merged_catalog SEMI JOIN movie_docs ON id = tmdbid WHERE is_listed)) AS n_with_movie
FROM (SELECT *, timezone('America/New_York', to_timestamp(timestamp)) AS clock FROM merged_ratings)
GROUP BY 1, 2, 3, 4, 5, 6
