WITH titles AS (
    SELECT id, title, coalesce(vote_count, 0) AS votes, trim(lower(title), ' ') AS typed
    FROM movie_docs WHERE id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, title DESC) = 1
), prefixes AS (
    SELECT *, left(typed, unnest(generate_series(1, least(length(typed), 10)))) AS prefix FROM titles
)
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY votes DESC, id))::INT AS rank,
       id AS tmdb_id, title, votes AS vote_count
FROM prefixes QUALIFY rank <= 5
