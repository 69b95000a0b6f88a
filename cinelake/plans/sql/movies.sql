SELECT * FROM movie_dimension
