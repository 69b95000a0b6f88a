SELECT file_day, id, title, release_date, budget, revenue, vote_average, vote_count, tagline, overview,
       coalesce(len(keywords.keywords), 0)::INT AS n_keywords, coalesce(len(reviews.results), 0)::INT AS n_reviews,
       coalesce(list_aggregate([k.name FOR k IN keywords.keywords], 'string_agg', ' '), '') AS keyword_text
FROM doc_changes WHERE file_day >= (SELECT date_trunc('month', max(file_day)) FROM doc_changes)
