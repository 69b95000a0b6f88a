SELECT id FROM id_export
