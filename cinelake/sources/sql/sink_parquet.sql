SELECT * FROM movie_links
