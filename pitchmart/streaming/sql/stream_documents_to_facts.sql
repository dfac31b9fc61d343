-- uses: match_records=document_matches, flat_matches
SELECT url, fetch_id, fact.*
FROM flat_matches
JOIN (SELECT url, max((fetched_at, fetch_id))[2] AS fetch_id FROM feed_documents WHERE feed = 'matches' GROUP BY url)
    USING (fetch_id)
