WITH RECURSIVE ties AS (
    SELECT a.movieid AS one, b.movieid AS another FROM movie_links a JOIN movie_links b USING (tmdbid)
    UNION SELECT a.movieid, b.movieid FROM movie_links a JOIN movie_links b USING (imdbid) WHERE imdbid <> ''
), reached AS (
    SELECT movieid, movieid AS other FROM movie_links
    UNION SELECT movieid, another FROM reached JOIN ties ON one = other
)
SELECT movieid, min(other) AS canonical_movieid, count(*) AS cluster_size FROM reached GROUP BY movieid
