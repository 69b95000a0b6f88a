-- Rating rows with a rating on the scale and a time.
SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5 AND timestamp > 0
