WITH kept AS (
    SELECT *, to_json((title, release_date, budget, revenue, vote_average, vote_count,
                       tagline, overview, keywords, reviews))::VARCHAR AS content
    FROM doc_changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, file_day ORDER BY line_id DESC) = 1
), versions AS (
    SELECT * FROM kept QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY file_day)
)
SELECT id, (row_number() OVER days)::INT AS version_no, file_day AS valid_from, lead(file_day) OVER days AS valid_to,
       title, release_date, budget, revenue, vote_average, vote_count, tagline, overview,
       coalesce(len(keywords.keywords), 0)::INT AS n_keywords, coalesce(len(reviews.results), 0)::INT AS n_reviews
FROM versions
WINDOW days AS (PARTITION BY id ORDER BY file_day)
