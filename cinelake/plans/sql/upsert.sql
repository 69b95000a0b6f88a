WITH latest AS (
    SELECT * EXCLUDE (line_id, file_day, arrived_at) FROM doc_changes
    WHERE file_day = (SELECT max(file_day) FROM doc_changes) AND id IS NOT NULL
)
SELECT id, title, release_date, budget, revenue, vote_average, vote_count, tagline, overview,
       coalesce(len(keywords.keywords), 0)::INT AS n_keywords, coalesce(len(reviews.results), 0)::INT AS n_reviews
FROM (SELECT * FROM movie_docs WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM latest) UNION SELECT * FROM latest)
