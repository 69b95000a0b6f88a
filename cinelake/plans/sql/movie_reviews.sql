SELECT id AS movie_id, review.id AS review_id, review.author AS author, review.content AS content
FROM (SELECT id, unnest(reviews.results) AS review FROM movie_docs)
