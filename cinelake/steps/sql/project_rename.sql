SELECT movieid AS ml_movie_id, tmdbid AS tmdb_movie_id FROM movie_links
