-- The snapshot once all waiting lines are merged.
SELECT DISTINCT * FROM movie_docs WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM newest_lines)
UNION ALL BY NAME
SELECT * FROM newest_lines
