SELECT tmdb_id, ts, 'ok' AS verdict,
       id, title, release_date, budget, revenue, vote_average, vote_count, tagline, overview,
       coalesce(json_array_length(payload, '$.keywords.keywords'), 0)::INT AS n_keywords,
       coalesce(json_array_length(payload, '$.reviews.results'), 0)::INT AS n_reviews
FROM json_payloads WHERE id IS NOT NULL
UNION ALL BY NAME
SELECT tmdb_id, ts,
       CASE WHEN content IS NULL THEN 'no_content' WHEN payload IS NULL THEN 'malformed' ELSE 'no_id' END AS verdict
FROM json_payloads WHERE id IS NULL
