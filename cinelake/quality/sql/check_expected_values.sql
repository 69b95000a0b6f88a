SELECT * FROM known_titles
