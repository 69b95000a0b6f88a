SELECT * EXCLUDE (delivery) FROM delivered_rows WHERE delivery = 1
