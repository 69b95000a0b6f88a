SELECT id, position::INT AS position, keyword.name AS name
FROM (
    SELECT id, unnest(range(len(keywords.keywords))) AS position, unnest(keywords.keywords) AS keyword FROM movie_docs
)
