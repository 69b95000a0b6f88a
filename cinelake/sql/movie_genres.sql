-- Each catalogue movie's distinct genres.
SELECT DISTINCT movieid, genre
FROM (SELECT movieid, unnest(string_split(genres, '|')) AS genre FROM movie_catalog)
WHERE genre <> ''
