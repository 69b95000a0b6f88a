WITH best AS (
    SELECT * FROM dated_documents
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY vote_count DESC NULLS LAST, title DESC NULLS LAST, release_date DESC NULLS LAST
    ) = 1
), known AS (
    SELECT movieid, id AS tmdb_movie_id, genres AS ml_genre, best.title, vote_count, year(released)::INT AS release_year
    FROM movie_links JOIN movie_catalog USING (movieid) JOIN best ON id = tmdbid
)
SELECT userid AS user_id, movieid AS ml_movie_id, timestamp, rating,
       year(rated)::INT AS year, dayofweek(rated)::INT + 1 AS weekday,
       tmdb_movie_id, ml_genre, title, vote_count, release_year
FROM timed_ratings LEFT JOIN known USING (movieid)
