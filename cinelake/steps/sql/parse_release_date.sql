SELECT id, release_date, released FROM dated_documents
