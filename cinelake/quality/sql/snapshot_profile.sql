WITH measured(field, value, measure) AS (
    SELECT 'id', id::VARCHAR, id::DOUBLE FROM movie_docs
    UNION ALL SELECT 'title', title, length(title) FROM movie_docs
    UNION ALL SELECT 'release_date', release_date, length(release_date) FROM movie_docs
    UNION ALL SELECT 'budget', budget::VARCHAR, budget FROM movie_docs
    UNION ALL SELECT 'revenue', revenue::VARCHAR, revenue FROM movie_docs
    UNION ALL SELECT 'vote_average', vote_average::VARCHAR, vote_average FROM movie_docs
    UNION ALL SELECT 'vote_count', vote_count::VARCHAR, vote_count FROM movie_docs
    UNION ALL SELECT 'tagline', tagline, length(tagline) FROM movie_docs
    UNION ALL SELECT 'overview', overview, length(overview) FROM movie_docs
    UNION ALL SELECT 'keywords', to_json(keywords.keywords)::VARCHAR, len(keywords.keywords) FROM movie_docs
    UNION ALL SELECT 'reviews', to_json(reviews.results)::VARCHAR, len(reviews.results) FROM movie_docs
)
SELECT field, count(measured.field) AS n_rows, count(measured.field) - count(measure) AS n_null,
       count(*) FILTER (measure = 0) AS n_unknown, count(DISTINCT value) FILTER (measure IS NOT NULL) AS n_distinct,
       min(measure) AS min_measure, max(measure) AS max_measure
FROM unnest(['id', 'title', 'release_date', 'budget', 'revenue', 'vote_average', 'vote_count',
             'tagline', 'overview', 'keywords', 'reviews']) fields(field)
LEFT JOIN measured USING (field)
GROUP BY field
