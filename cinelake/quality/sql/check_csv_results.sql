SELECT 'not_empty' AS check_name, table_name AS subject, n_rows, n_rows > 0 AS passed FROM result_sizes
UNION ALL SELECT side || '_title', movieid::VARCHAR, n_found, passed FROM known_titles
