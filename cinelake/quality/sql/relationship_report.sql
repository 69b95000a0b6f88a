WITH checked(rule, key, broken) AS (
    SELECT 'rating_has_movie', movieid, movieid NOT IN (SELECT movieid FROM movie_catalog) FROM ratings
    UNION ALL SELECT 'tag_has_movie', movieid, movieid NOT IN (SELECT movieid FROM movie_catalog) FROM user_tags
    UNION ALL SELECT 'link_has_movie', movieid, movieid NOT IN (SELECT movieid FROM movie_catalog) FROM movie_links
    UNION ALL SELECT 'movie_has_link', movieid, movieid NOT IN (SELECT movieid FROM movie_links) FROM movie_catalog
    UNION ALL
    SELECT 'link_has_document', tmdbid, NOT EXISTS (SELECT 1 FROM movie_docs WHERE id = tmdbid) FROM movie_links
    UNION ALL SELECT 'document_linked_once', tmdbid, count(*) OVER (PARTITION BY tmdbid) > 1 FROM movie_links
    UNION ALL SELECT 'document_id_unique', id, count(*) OVER (PARTITION BY id) > 1 FROM movie_docs
)
SELECT rule, count(key) AS n_checked, count(key) FILTER (broken) AS n_broken,
       count(DISTINCT key) FILTER (broken) AS n_broken_keys, count(key) FILTER (broken) = 0 AS passed
FROM unnest(['rating_has_movie', 'tag_has_movie', 'link_has_movie', 'movie_has_link',
             'link_has_document', 'document_linked_once', 'document_id_unique']) rules(rule)
LEFT JOIN checked USING (rule)
GROUP BY rule
