-- Every token in the distinct texts of the documents that have keywords.
SELECT id AS tmdb_id, field, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term
FROM (
    SELECT id, 'title' AS field, title AS text FROM movie_docs
    UNION SELECT id, 'tagline', tagline FROM movie_docs
    UNION SELECT id, 'overview', overview FROM movie_docs
    UNION SELECT id, 'keywords', name FROM keyword_sets
)
WHERE id IN (SELECT id FROM movie_docs WHERE len(keywords.keywords) > 0)
