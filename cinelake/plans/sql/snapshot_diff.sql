WITH compared AS (
    SELECT n.id, count(s.id) AS n_stored, min(concat_ws(',',
        CASE WHEN n.title IS DISTINCT FROM s.title THEN 'title' END,
        CASE WHEN n.release_date IS DISTINCT FROM s.release_date THEN 'release_date' END,
        CASE WHEN n.budget IS DISTINCT FROM s.budget THEN 'budget' END,
        CASE WHEN n.revenue IS DISTINCT FROM s.revenue THEN 'revenue' END,
        CASE WHEN n.vote_average IS DISTINCT FROM s.vote_average THEN 'vote_average' END,
        CASE WHEN n.vote_count IS DISTINCT FROM s.vote_count THEN 'vote_count' END,
        CASE WHEN n.tagline IS DISTINCT FROM s.tagline THEN 'tagline' END,
        CASE WHEN n.overview IS DISTINCT FROM s.overview THEN 'overview' END,
        CASE WHEN n.keywords IS DISTINCT FROM s.keywords THEN 'keywords' END,
        CASE WHEN n.reviews IS DISTINCT FROM s.reviews THEN 'reviews' END
    )) AS fields
    FROM newest_lines n LEFT JOIN (SELECT DISTINCT * FROM movie_docs) s ON s.id = n.id
    GROUP BY n.id
)
SELECT id, (SELECT count(*) FROM doc_changes c WHERE c.id = compared.id) AS n_lines, n_stored,
       CASE WHEN n_stored = 0 THEN 'inserted' WHEN n_stored > 1 THEN 'conflict'
            WHEN fields = '' THEN 'unchanged' ELSE 'updated' END AS change_type,
       CASE WHEN n_stored = 1 THEN nullif(fields, '') END AS changed_fields
FROM compared
