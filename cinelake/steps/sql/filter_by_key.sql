SELECT * FROM movie_catalog WHERE movieid IN (SELECT movieid FROM user_tags)
