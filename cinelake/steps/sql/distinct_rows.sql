SELECT DISTINCT * FROM ratings
