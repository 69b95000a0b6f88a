WITH days AS (
    SELECT *, to_json((title, release_date, budget, revenue, vote_average, vote_count,
                       tagline, overview, keywords, reviews))::VARCHAR AS content
    FROM doc_changes WHERE id IS NOT NULL AND file_day <= (SELECT max(file_day) - 7 FROM doc_changes)
    QUALIFY row_number() OVER (PARTITION BY id, file_day ORDER BY line_id DESC) = 1
), latest AS (
    SELECT * FROM (FROM days QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY file_day))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_day DESC) = 1
)
SELECT id, title, release_date, budget, revenue, vote_average, vote_count, tagline, overview,
       coalesce(len(keywords.keywords), 0)::INT AS n_keywords, coalesce(len(reviews.results), 0)::INT AS n_reviews,
       file_day AS valid_from
FROM (
    SELECT DISTINCT * FROM movie_docs WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM latest)
    UNION ALL BY NAME SELECT * FROM latest
)
