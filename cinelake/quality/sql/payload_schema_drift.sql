SELECT m.key AS member,
       CASE WHEN m.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(m.type)
            WHEN m.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS n_payloads, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days,
       m.key IN ('id', 'title', 'release_date', 'budget', 'revenue', 'vote_average', 'vote_count',
                 'tagline', 'overview', 'keywords', 'reviews') AS in_schema
FROM (SELECT day, payload FROM json_payloads WHERE payload IS NOT NULL), LATERAL json_each(payload) m
GROUP BY 1, 2
