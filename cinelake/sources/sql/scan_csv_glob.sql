SELECT userid, movieid, rating, timestamp FROM delivered_rows WHERE delivery = 1 AND table_name = 'ratings'
