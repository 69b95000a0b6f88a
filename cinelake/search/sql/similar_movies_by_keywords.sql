WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM keyword_sets
), pairs AS (
    SELECT a.id AS tmdb_id, b.id AS similar_id, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.name = b.name AND a.id <> b.id GROUP BY a.id, b.id, a.size, b.size
)
SELECT tmdb_id, (row_number() OVER (PARTITION BY tmdb_id ORDER BY jaccard DESC, similar_id))::INT AS rank,
       similar_id, n_shared, jaccard
FROM pairs WHERE n_shared >= 3 AND jaccard >= 0.5
QUALIFY rank <= 10
