-- What each address served last.
SELECT * FROM feed_documents
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
