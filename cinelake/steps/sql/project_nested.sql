SELECT id, place::INT AS position, keywords.keywords[place + 1].name AS keyword, reviews.results[place + 1].author AS author
FROM (
    SELECT *, unnest(CASE WHEN n > 0 THEN range(n) ELSE [NULL] END) AS place
    FROM (SELECT *, greatest(len(keywords.keywords), len(reviews.results)) AS n FROM movie_docs)
)
