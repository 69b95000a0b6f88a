SELECT timestamp, strftime(rated, '%Y-%m-%d %H:%M:%S') AS ts FROM timed_ratings
