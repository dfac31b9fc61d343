-- uses: document_matches, latest_documents
SELECT url, document_matches.* FROM document_matches JOIN latest_documents USING (fetch_id)
