-- The keyword text of each id that has keywords, over all its rows.
SELECT id, coalesce(string_agg(text, ' ' ORDER BY text), '') AS keywords
FROM (
    SELECT id, list_aggregate([k.name FOR k IN keywords.keywords], 'string_agg', ' ') AS text
    FROM movie_docs WHERE id IS NOT NULL AND len(keywords.keywords) > 0
)
GROUP BY id
