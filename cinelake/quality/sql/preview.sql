SELECT userid, movieid, rating, timestamp, strftime(rated, '%Y-%m-%d %H:%M:%S') AS ts FROM timed_ratings
ORDER BY userid, movieid, timestamp NULLS LAST, rating NULLS LAST LIMIT 5
