SELECT timestamp, year(rated)::INT AS year, week(rated)::INT AS week FROM timed_ratings
