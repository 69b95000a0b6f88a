SELECT tmdb_id AS id, title, keywords FROM feed_rows
