SELECT movieid, imdbid,
       CASE WHEN regexp_full_match(imdbid, '[+-]?\d+') THEN try_cast(imdbid AS BIGINT) END AS imdb_number
FROM movie_links
