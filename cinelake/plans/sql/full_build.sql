WITH measured AS (
    SELECT 'snapshot' AS table_name, id AS key, title FROM merged_snapshot
    UNION ALL
    SELECT 'movies', movieid, s.title
    FROM movie_links JOIN movie_catalog USING (movieid) JOIN merged_snapshot s ON id = tmdbid
    UNION ALL SELECT 'rating', userid, NULL FROM ratings
    UNION ALL SELECT DISTINCT 'rating_time', timestamp, NULL FROM ratings
    UNION ALL
    SELECT 'movie_for_search', id, title FROM merged_snapshot
    WHERE id IN (SELECT id FROM merged_snapshot WHERE len(keywords.keywords) > 0)
)
SELECT name AS table_name, count(m.table_name) AS n_rows, count(DISTINCT key) AS n_keys,
       coalesce(sum(length(title)), 0)::BIGINT AS title_chars, count(m.table_name) > 0 AS passed
FROM unnest(['snapshot', 'movies', 'rating', 'rating_time', 'movie_for_search']) t(name)
LEFT JOIN measured m ON m.table_name = name
GROUP BY name
