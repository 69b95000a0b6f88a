"""Reports on movies, genres, audiences and tags."""
