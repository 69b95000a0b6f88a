-- Whether the known movies have their titles in the catalogue and in the dimension.
WITH expectations(movieid, side, expected) AS (
    VALUES (8012::BIGINT, 'source', 'Oshuvel (Oshuvêl na tarim) (1997)'),
           (8012, 'result', 'Oshuvel'),
           (169518, 'source', 'Drenmar of the Quolth: The Selvith Story (2012)'),
           (169518, 'result', 'Drenmar of the Quolth: The Selvith Story')
), found AS (
    SELECT movieid, 'source' AS side, title FROM movie_catalog
    UNION ALL SELECT ml_movie_id, 'result', title FROM movie_dimension
)
SELECT movieid, side, expected, count(found.side) AS n_found, min(title) AS actual,
       bool_and(title IS NOT DISTINCT FROM expected) AS passed
FROM expectations LEFT JOIN found USING (movieid, side)
GROUP BY ALL
