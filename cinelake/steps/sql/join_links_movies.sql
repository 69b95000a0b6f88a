SELECT * FROM movie_links JOIN movie_catalog USING (movieid)
