SELECT * FROM pooled_texts
