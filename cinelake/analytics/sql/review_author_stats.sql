WITH written AS (
    SELECT DISTINCT id, review FROM (SELECT id, unnest(reviews.results) AS review FROM movie_docs)
    WHERE id IS NOT NULL AND review.author <> ''
), counted AS (
    SELECT id, review.author AS author, coalesce(len(regexp_extract_all(review.content, '[\p{L}\p{N}]+')), 0) AS words
    FROM written
)
SELECT author, count(*) AS n_reviews, count(DISTINCT id) AS n_movies, avg(words) AS mean_words, max(words) AS max_words
FROM counted GROUP BY author
