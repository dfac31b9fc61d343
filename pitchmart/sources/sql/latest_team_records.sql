-- uses: read_teams_feed, latest_documents
SELECT * EXCLUDE (fetch_id) FROM read_teams_feed SEMI JOIN latest_documents USING (fetch_id)
