WITH entries AS (
    SELECT id, line_id IS NOT NULL AS is_new, title, tagline, overview,
           coalesce(list_aggregate([k.name FOR k IN keywords.keywords], 'string_agg', ' '), '') AS text
    FROM (SELECT * FROM movie_docs UNION ALL BY NAME SELECT * FROM newest_lines)
    WHERE len(keywords.keywords) > 0 AND id IN (SELECT id FROM newest_lines)
)
SELECT DISTINCT coalesce(n.id, s.id) AS tmdb_id,
       CASE WHEN s.id IS NULL THEN 'add' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS action,
       n.title, n.text AS keywords, n.tagline, n.overview
FROM (SELECT * FROM entries WHERE is_new) n FULL JOIN (SELECT * FROM entries WHERE NOT is_new) s ON s.id = n.id
WHERE n.text IS DISTINCT FROM s.text OR n.title IS DISTINCT FROM s.title
   OR n.tagline IS DISTINCT FROM s.tagline OR n.overview IS DISTINCT FROM s.overview
