SELECT * EXCLUDE (delivery, tag) FROM delivered_rows WHERE delivery = 1 AND table_name <> 'tags'
