"""Document search: inverted index, ranking, autocomplete and related keywords."""
