SELECT movieid AS ml_movie_id, id AS tmdb_movie_id, c.title AS source_title, d.title AS result_title,
       coalesce(regexp_full_match(c.title, regexp_escape(d.title) || '( \([^()]*\))* *'), false) AS passed
FROM movie_links JOIN movie_catalog c USING (movieid) JOIN movie_docs d ON id = tmdbid
