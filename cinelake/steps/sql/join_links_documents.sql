SELECT movieid, tmdbid, title FROM movie_links JOIN movie_docs ON id = tmdbid
