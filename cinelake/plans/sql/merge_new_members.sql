WITH newest AS (
    SELECT id, title, payload FROM json_payloads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, content DESC) = 1
), extras AS (
    SELECT newest.id, item.key AS member, item.value,
           CASE WHEN item.type = 'VARCHAR' THEN 'string'
                WHEN item.type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(item.type) ELSE 'number' END AS kind
    FROM newest, json_each(payload) item
    WHERE item.type <> 'NULL' AND item.key NOT IN ('_fetched_at', 'id', 'title', 'release_date', 'budget', 'revenue',
        'vote_average', 'vote_count', 'tagline', 'overview', 'keywords', 'reviews')
)
SELECT id, title, member, kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value,
       CASE kind WHEN 'array' THEN json_array_length(value) WHEN 'object' THEN len(json_keys(value)) END::INT AS n_items
FROM (
    SELECT id, title FROM newest
    UNION ALL
    SELECT id, title FROM (SELECT DISTINCT * FROM movie_docs WHERE id IS NOT NULL) ANTI JOIN newest USING (id)
) LEFT JOIN extras USING (id)
