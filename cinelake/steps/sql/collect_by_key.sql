SELECT id AS movie_id, string_agg(name, '|' ORDER BY name) AS names FROM keyword_sets GROUP BY id
