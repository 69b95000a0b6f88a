SELECT id, coalesce(list_aggregate([k.name FOR k IN keywords.keywords], 'string_agg', ' '), '') AS keywords
FROM movie_docs
