WITH counted AS (
    SELECT movieid, trim(lower(tag), ' ') AS tag, count(DISTINCT userid) AS n_users
    FROM user_tags WHERE trim(tag, ' ') <> '' GROUP BY 1, 2
), covered AS (
    SELECT DISTINCT movieid, trim(lower(name), ' ') AS tag FROM movie_links JOIN keyword_sets ON id = tmdbid
)
SELECT movieid, (row_number() OVER (PARTITION BY movieid ORDER BY n_users DESC, tag))::INT AS rank,
       tag, n_users, covered.tag IS NOT NULL AS is_keyword
FROM counted LEFT JOIN covered USING (movieid, tag)
QUALIFY rank <= 5
