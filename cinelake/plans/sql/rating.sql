SELECT userid AS user_id, movieid AS ml_movie_id, timestamp, rating FROM ratings
