SELECT term, tmdb_id, field, count(*) AS tf, count(DISTINCT tmdb_id) OVER (PARTITION BY term) AS df
FROM feed_tokens GROUP BY term, tmdb_id, field
