SELECT id AS movie_id, keyword.id AS keyword_id, keyword.name AS name
FROM (SELECT id, unnest(keywords.keywords) AS keyword FROM movie_docs)
