SELECT DISTINCT timestamp, year(rated)::INT AS year, month(rated)::INT AS month, day(rated)::INT AS day,
       hour(rated)::INT AS hour, week(rated)::INT AS week, dayofweek(rated)::INT + 1 AS weekday
FROM timed_ratings
