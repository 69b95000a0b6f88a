SELECT * FROM merged_ratings
