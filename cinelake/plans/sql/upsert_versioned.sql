SELECT id, title, release_date, budget, revenue, vote_average, vote_count, tagline, overview,
       coalesce(len(keywords.keywords), 0)::INT AS n_keywords, coalesce(len(reviews.results), 0)::INT AS n_reviews,
       file_day, line_id
FROM merged_snapshot
