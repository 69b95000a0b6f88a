-- The search feed.
SELECT id AS tmdb_id, title, p.keywords, tagline, overview FROM movie_docs JOIN pooled_texts p USING (id)
