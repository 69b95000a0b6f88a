-- Each link with its catalogue row and each row of its document.
SELECT movieid AS ml_movie_id, id AS tmdb_movie_id, genres AS ml_genre,
       year(released)::INT AS release_year, month(released)::INT AS release_month,
       day(released)::INT AS release_day, budget, revenue, d.title, vote_average, vote_count
FROM movie_links JOIN movie_catalog USING (movieid) JOIN dated_documents d ON id = tmdbid
