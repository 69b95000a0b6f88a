-- The distinct keyword names of each document id.
SELECT DISTINCT id, keyword.name AS name
FROM (SELECT id, unnest(keywords.keywords) AS keyword FROM movie_docs)
WHERE id IS NOT NULL AND keyword.name IS NOT NULL
