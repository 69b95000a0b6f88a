SELECT * EXCLUDE (is_listed) FROM merged_catalog
