SELECT timestamp, dayofweek(rated)::INT + 1 AS weekday FROM timed_ratings
