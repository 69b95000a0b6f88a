SELECT timestamp, day(rated)::INT AS day, hour(rated)::INT AS hour FROM timed_ratings
