-- Each user's latest valid rating of each movie.
SELECT * FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC) = 1
