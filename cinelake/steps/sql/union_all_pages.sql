SELECT * FROM walked_mentions
